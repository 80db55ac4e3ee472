"""citescope: journal competition and citation analytics on Spark.

The library turns landed responses of a bibliographic harvest (work lists by
journal, work records, venue records, citation links and journal titles) into
the tables of a competitor study: the base journal's articles and authors,
its citation links, a ranking of competing journals, an enriched authorship
table across them, a coverage report, institution profiles and per-region
clusters, plus trend and network tables for dashboards.

Every operator is a function from DataFrames to a DataFrame; the plans in
``citescope.plans`` compose them from a folder of landed tables.
"""

from citescope.config import StudyParams

__all__ = ["StudyParams"]
