"""Column expressions: JVM-side, whole-stage-codegen friendly, no Python UDFs."""

from citescope.functions.dates import (date_key, first_date_part, format_partial_date,
                                       pick_date_parts, publication_window)
from citescope.functions.identifiers import extract_doi, has_doi, join_issns, strip_blanks
from citescope.functions.regions import REGION_CODES, classify_region
from citescope.functions.rounding import guarded_percent, rounded_share

__all__ = [
    "date_key", "first_date_part", "format_partial_date", "pick_date_parts",
    "publication_window", "extract_doi", "has_doi", "join_issns", "strip_blanks",
    "REGION_CODES", "classify_region", "guarded_percent", "rounded_share",
]
