"""Period labels and quarter-to-season mappings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.numeric import collection_literal

# The season that begins when each quarter's snapshot is taken, in display order.
SEASON_OF_QUARTER = {
    "Q1": "Early Spring",
    "Q2": "Early Summer",
    "Q3": "Early Autumn",
    "Q4": "Early Winter",
}
QUARTERS = tuple(SEASON_OF_QUARTER)
SEASONS = tuple(SEASON_OF_QUARTER.values())


def season_of(quarter: Column | str) -> Column:
    """Map a quarter (Q1 to Q4) to its season, returning null for any other value."""
    return F.try_element_at(
        collection_literal(SEASON_OF_QUARTER, "map<string,string>"), quarter
    )


def all_seasons() -> Column:
    """Return the four seasons as an array, starting with spring."""
    return collection_literal(SEASONS, "array<string>")


def period_label(
    quarter: Column | str = "quarter", year: Column | str = "year"
) -> Column:
    """Format a period label such as ``Q1_24``."""
    return F.concat_ws("_", quarter, year)
