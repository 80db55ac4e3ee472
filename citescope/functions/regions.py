"""World regions of country codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "Other"

# Region labels and the ISO country codes they hold, as the study defines them.
# Matching is exact and case-sensitive; every other value, null included, is 'Other'.
REGION_CODES = {
    "China (CN)": "CN",
    "Korea & India": "KR IN",
    "High-Income Research Countries":
        "AT AU BE CA CH DE DK ES FI FR GB IE IL IT JP NL NO SE SG US",
    "Emerging/Transition Countries":
        "AE AR BD BG BR CL CM CO CZ DZ EE EG ET FJ GR HK HR HU ID IQ IR IS JO KW KZ LB "
        "LK LT LU LV MO MT MX MY NZ OM PE PH PK PL PR PT QA RO RS RU SA SI SK TH TN TR "
        "UA UY VE VN ZA",
}


def region_pairs() -> list[tuple[str, str]]:
    """(code, region) pairs of the map above."""
    return [(code, region) for region, codes in REGION_CODES.items() for code in codes.split()]


def region_map() -> Column:
    """The code-to-region map as a literal map column (no join needed)."""
    flat = []
    for code, region in region_pairs():
        flat += [F.lit(code), F.lit(region)]
    return F.create_map(*flat)


def classify_region(country: Column) -> Column:
    """The region of a country code; 'Other' for anything not in the map."""
    return F.coalesce(F.try_element_at(region_map(), country), F.lit(OTHER))
