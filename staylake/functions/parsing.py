"""Parsers for numbers, dates and flags in scraped text. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.numeric import collection_literal

UNKNOWN = "unknown"
FLAG_CODES = {"f": 0, "t": 1}
SUPERHOST_CODES = {**FLAG_CODES, UNKNOWN: 2}

_AMOUNT_PATTERN = r"\A *+(-?[0-9]++(?:\.[0-9]++)?) *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_price(text: Column | str) -> Column:
    """Parse a price string such as ``$1,250.00`` into a double."""
    amount = F.regexp_extract(
        F.regexp_replace(text, r"[$,]", ""), _AMOUNT_PATTERN, 1
    ).try_cast("double")
    return F.when(F.abs(amount) < float("inf"), amount)


def parse_bathrooms(text: Column | str) -> Column:
    """Extract the first digit sequence as a double: 1 for ``1.5 baths``, null for ``Half-bath``."""
    return F.regexp_extract(text, r"[0-9]+", 0).try_cast("double")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with ``unknown``."""
    return F.coalesce(text, F.lit(UNKNOWN))


def encode_flag(flag: Column | str, codes: dict[str, int] = FLAG_CODES) -> Column:
    """Map a flag to its integer code by exact match against ``codes``."""
    return F.try_element_at(collection_literal(codes, "map<string,int>"), flag)
