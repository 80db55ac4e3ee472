"""Identifiers: DOIs inside link identifier lists and ISSN lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 'doi:' token starts the text or follows a space; the DOI runs to the next space.
_DOI_TOKEN = " doi:"


def _token_at(ids: Column) -> Column:
    """Where the first 'doi:' token starts, from 1; 0 when there is none."""
    return F.instr(F.concat(F.lit(" "), ids), _DOI_TOKEN)


def has_doi(ids: Column) -> Column:
    """True when a space-separated identifier list holds a 'doi:' token."""
    return _token_at(ids) > 0


def extract_doi(ids: Column) -> Column:
    """The text after the first 'doi:' token, up to the next space; the value
    unchanged when there is no such token. No case folding."""
    rest = F.substr(ids, _token_at(ids) + F.lit(len(_DOI_TOKEN) - 1))
    return F.when(has_doi(ids), F.substring_index(rest, " ", 1)).otherwise(ids)


def join_issns(issns: Column) -> Column:
    """An ISSN list as one ', '-separated string; '' when the list is absent."""
    return F.coalesce(F.array_join(issns, ", "), F.lit(""))


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
