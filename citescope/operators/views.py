"""Dashboard tables: trends, collaboration network and filter cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope.functions import classify_region
from citescope.operators.ranking import numbered
from citescope.sources.interim import kept

INST = ["affiliation", "country"]


def publication_year(published_date) -> F.Column:
    """The leading four digits of a date text; null when absent."""
    return F.nullif(F.regexp_extract(published_date, r"^(\d{4})", 1), F.lit("")).cast("int")


def distinct_institution_works(final: DataFrame) -> DataFrame:
    """Distinct (doi, affiliation, country, year) with all four present, so
    the ISSN fan-out and repeated authors count once."""
    return (final.select("doi", *INST, publication_year(F.col("published_date")).alias("year"))
            .where(F.col("doi").isNotNull() & F.col("affiliation").isNotNull()
                   & F.col("country").isNotNull() & F.col("year").isNotNull())
            .distinct())


def top_institutions_by_year(final: DataFrame, n: int = 10) -> DataFrame:
    """Per year, the n institutions with the most distinct works (ties by
    affiliation, then country). The per-year limit is applied inside each
    partition before the window's shuffle."""
    counts = (distinct_institution_works(final)
              .groupBy("year", *INST).agg(F.count("*").alias("works")))
    order = Window.partitionBy("year").orderBy(F.desc("works"), "affiliation", "country")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("year", "rank", F.col("affiliation").alias("institution"), "country", "works"))


def coauthorship_edges(final: DataFrame, block_rows: int = 256) -> DataFrame:
    """Unordered institution pairs weighted by the distinct works they share:
    the links of `coauthorship_links` with the names of both institutions."""
    links, institutions = coauthorship_links(final, block_rows)
    a, b = (institutions.toDF(side, f"{side}_institution", f"{side}_country") for side in "ab")
    return (links.join(a, "a").join(b, "b")
            .select("a_institution", "a_country", "b_institution", "b_country", "works"))


def coauthorship_links(final: DataFrame, block_rows: int = 256) -> tuple[DataFrame, DataFrame]:
    """(a, b, works) for each unordered pair of institutions that share works, and
    (node, institution, country), which numbers these institutions in the order of their names; a < b.

    Every pair of a work's distinct institutions is a link, so a work with
    m institutions yields m(m-1)/2 pairs, which are counted as pairs of
    numbers. To keep one huge work from landing in a single task, a work with
    more than `block_rows` institutions is cut into ceil(m / block_rows) hash
    blocks and its pairs are generated per block pair, each block pair its own
    join key. Small works join as one block.
    """
    di = kept(distinct_institution_works(final).select("doi", *INST).distinct())
    shared = di.join(di.groupBy("doi").agg(F.count("*").alias("m")).where("m > 1"), "doi")
    institutions = kept(numbered(shared.select(*INST).distinct(), [F.struct(*INST)], "node")
                        .select("node", F.col("affiliation").alias("institution"), "country"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("m") / F.lit(block_rows))).cast("int")
    di = (shared.join(institutions.withColumnRenamed("institution", "affiliation"), INST)
          .withColumn("nb", blocks)
          .withColumn("blk", F.pmod(F.xxhash64("node"), F.col("nb")).cast("int")))
    left = di.select("doi", F.col("node").alias("x"), F.col("blk").alias("lo"),
                     F.explode(F.sequence(F.col("blk"), F.col("nb") - 1)).alias("hi"))
    right = di.select("doi", F.col("node").alias("y"), F.col("blk").alias("hi"),
                      F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("lo"))
    keep = (F.col("lo") != F.col("hi")) | (F.col("x") < F.col("y"))
    links = (left.join(right, ["doi", "lo", "hi"]).where(keep)
             .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("works")))
    return links, institutions


def cluster_collaboration(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Co-authorship weights summed between (region, cluster) groups; each
    unordered pair of groups once, a group with itself included."""
    c = clusters.select("institution", "country", "region", "region_cluster")
    ca = c.select(F.col("institution").alias("a_institution"), F.col("country").alias("a_country"),
                  F.struct("region", "region_cluster").alias("ga"))
    cb = c.select(F.col("institution").alias("b_institution"), F.col("country").alias("b_country"),
                  F.struct("region", "region_cluster").alias("gb"))
    j = edges.join(ca, ["a_institution", "a_country"]).join(cb, ["b_institution", "b_country"])
    lo, hi = F.least("ga", "gb"), F.greatest("ga", "gb")
    return (j.groupBy(lo.alias("g1"), hi.alias("g2"))
            .agg(F.sum("works").cast("long").alias("works"), F.count("*").alias("edges"))
            .select(F.col("g1.region").alias("a_region"), F.col("g1.region_cluster").alias("a_cluster"),
                    F.col("g2.region").alias("b_region"), F.col("g2.region_cluster").alias("b_cluster"),
                    "works", "edges"))


def collaboration_by_region(edges: DataFrame) -> DataFrame:
    """(a_region, b_region, weight): co-authorship weights summed between world
    regions; each unordered pair of regions once, a region with itself included."""
    a, b = classify_region(F.col("a_country")), classify_region(F.col("b_country"))
    return (edges.groupBy(F.least(a, b).alias("a_region"), F.greatest(a, b).alias("b_region"))
            .agg(F.sum("works").cast("long").alias("weight")))


def journal_impact_by_year(articles: DataFrame, citations: DataFrame, years: list[int]) -> DataFrame:
    """(year, works, citations, impact): for each of `years`, the articles of
    the two years before, the citations of that year to them, and citations per
    work (null without works).

    citations: source_doi (the cited article), related_doi and creation; a pair
    of works counts once, in its earliest year, as does an article. Only
    counts per year are joined, so the result has one small row for each year."""
    works = (articles.select("doi", publication_year(F.col("published_date")).alias("of"))
             .where("doi is not null and of is not null").groupBy("doi").agg(F.min("of").alias("of")))
    cited = (citations.select("source_doi", "related_doi", publication_year(F.col("creation")).alias("year"))
             .where("year is not null").groupBy("source_doi", "related_doi").agg(F.min("year").alias("year"))
             .join(works, F.col("source_doi") == F.col("doi")).where("year - of in (1, 2)")
             .groupBy("year").agg(F.count("*").alias("citations")))
    per_year = works.select(F.explode(F.array(F.expr("of + 1"), F.expr("of + 2"))).alias("year")).groupBy("year").agg(F.count("*").alias("works"))
    asked = articles.sparkSession.createDataFrame([(y,) for y in years], "year int")
    return (asked.join(per_year, "year", "left").join(cited, "year", "left")
            .select("year", F.coalesce("works", F.lit(0)).alias("works"), F.coalesce("citations", F.lit(0)).alias("citations"))
            .withColumn("impact", F.try_divide("citations", "works")))


def journal_trend_by_year(final: DataFrame) -> DataFrame:
    """Per (journal, publication year): distinct works, authorship rows and
    distinct institutions, the dashboard's trend lines. Rows are attributed
    to the journal of their ISSN piece, so a work listed under two journals
    counts for both; rows without a title or a year are left out."""
    year = publication_year(F.col("published_date"))
    inst = F.when(F.col("affiliation").isNotNull() & F.col("country").isNotNull(),
                  F.struct("affiliation", "country"))
    return (final.where(F.col("journal").isNotNull())
            .select("journal", year.alias("year"), "doi", inst.alias("inst"))
            .where(F.col("year").isNotNull())
            .groupBy("journal", "year")
            .agg(F.count_distinct("doi").alias("works"), F.count("*").alias("authorships"),
                 F.count_distinct("inst").alias("institutions")))


def publication_cube(final: DataFrame) -> DataFrame:
    """Distinct works and institutions for every (journal or all, year or
    all) choice; `level` names the grouped columns, and a null value inside
    a grouped column is a group of its own.

    Works and institutions become items of one column. The fanned-out rows are
    first reduced to distinct items of a journal and year, so that only those
    are copied for each choice."""
    text = lambda c: F.col(c).cast("string")
    nothing = F.lit(None).cast("string")
    inst = F.when(F.col("affiliation").isNotNull(), text("country"))
    items = (final.select("journal", publication_year(F.col("published_date")).alias("year"), F.explode(F.array(
                 F.struct(text("doi").alias("name"), nothing.alias("country")),
                 F.struct(F.when(F.col("country").isNotNull(), text("affiliation")).alias("name"), inst.alias("country")))).alias("item"))
             .distinct())
    choices = [["journal", "year"], ["journal"], ["year"], []]
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in ("journal", "year")))
    return (items.groupingSets([[*c, "item"] for c in choices], "journal", "year", "item").agg(level.alias("level"))
            .groupBy("level", "journal", "year")
            .agg(F.count_if(F.expr("item.name is not null and item.country is null")).alias("works"),
                 F.count_if(F.expr("item.country is not null")).alias("institutions")))
