"""Declared schemas of the landed tables, the parsed bodies and the outputs.

Nothing is inferred: empty inputs give empty, typed outputs.
"""

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType, DoubleType, MapType)

CORRUPT = "_corrupt_record"


def _envelope(*extra: StructField) -> StructType:
    return StructType([
        StructField("response_id", LongType()),
        StructField("request_key", StringType()),
        *extra,
        StructField("attempt", IntegerType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
    ])


_BODY = StructField("body", StringType())

LANDED = {
    "work_pages": _envelope(StructField("page", IntegerType()), _BODY),
    "work_records": _envelope(_BODY),
    "venue_lookups": _envelope(_BODY),
    "journal_lookups": _envelope(_BODY),
    "link_records": _envelope(
        StructField("mode", StringType()),
        StructField("item", IntegerType()),
        StructField("citing", StringType()),
        StructField("cited", StringType()),
        StructField("creation", StringType()),
    ),
}

DATE = StructType([StructField("date-parts", ArrayType(ArrayType(IntegerType())))])

WORK_ITEM = StructType([
    StructField("DOI", StringType()),
    StructField("ISSN", ArrayType(StringType())),
    StructField("type", StringType()),
    StructField("published-print", DATE),
    StructField("published-online", DATE),
])

# Body of a work-list page.
WORK_PAGE_BODY = StructType([
    StructField("message", StructType([
        StructField("total-results", LongType()),
        StructField("next-cursor", StringType()),
        StructField("items", ArrayType(WORK_ITEM)),
    ])),
])

INSTITUTION = StructType([
    StructField("display_name", StringType()),
    StructField("country_code", StringType()),
])

AUTHORSHIP = StructType([
    StructField("author_position", StringType()),
    StructField("author", StructType([
        StructField("id", StringType()),
        StructField("display_name", StringType()),
        StructField("orcid", StringType()),
    ])),
    StructField("institutions", ArrayType(INSTITUTION)),
])

# Body of a work record. open_access is read as a map so that an absent
# status key can be told apart from an explicit null status.
WORK_RECORD_BODY = StructType([
    StructField("doi", StringType()),
    StructField("title", StringType()),
    StructField("publication_year", IntegerType()),
    StructField("open_access", MapType(StringType(), StringType())),
    StructField("host_venue", StructType([
        StructField("display_name", StringType()),
        StructField("issn_l", StringType()),
    ])),
    StructField("authorships", ArrayType(AUTHORSHIP)),
])

VENUE_BODY = StructType([
    StructField("message", StructType([
        StructField("DOI", StringType()),
        StructField("container-title", ArrayType(StringType())),
        StructField("ISSN", ArrayType(StringType())),
    ])),
])

JOURNAL_BODY = StructType([
    StructField("message", StructType([
        StructField("title", StringType()),
        StructField("ISSN", ArrayType(StringType())),
    ])),
])


def _struct(ddl: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t) for n, t in ddl])


S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()

ARTICLES = _struct([("doi", S), ("published_date", S), ("issn", S), ("type", S)])
SOURCED_ARTICLES = _struct([("source_issn", S)] + [(f.name, f.dataType) for f in ARTICLES])

AUTHORS = _struct([
    ("doi", S), ("published_date", S), ("issn", S), ("oa_status", S), ("type", S),
    ("author_name", S), ("author_position", S), ("orcid", S), ("affiliation", S),
    ("country", S), ("author_id", S)])
SOURCED_AUTHORS = _struct([("source_issn", S)] + [(f.name, f.dataType) for f in AUTHORS])

MANIFEST = _struct([("issn", S), ("from_year", I), ("until_year", I),
                    ("retrieved_on", S), ("is_base", B)])

FINAL = _struct([(f.name, f.dataType) for f in AUTHORS] + [
    ("source_issn", S), ("region", S), ("cites", L), ("referenced", L),
    ("journal_author", S), ("journal", S)])

RANKING = _struct([("journal", S), ("issn", S), ("references", L),
                   ("citations", L), ("total_score", L), ("rank", I)])

ERROR_REPORT = _struct([("order", I), ("object", S), ("issn", S), ("total", L),
                        ("failed", L), ("error_percent", D)])

REGION_CLUSTER = _struct([
    ("institution", S), ("country", S), ("publications", D), ("region", S),
    ("oa_percentage", D), ("leadership_percentage", D),
    ("journal_publications", D), ("region_cluster", I), ("region_cluster_k", I)])
