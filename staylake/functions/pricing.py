"""Price bands, stay quotes, occupancy and host earnings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.numeric import collection_literal, round_half_even

# Nightly price bands in ascending order, and the lower bound of each band after the first.
PRICE_BANDS = (
    "Extremely Cheap (<$20)",
    "Very Cheap ($20-$50)",
    "Cheap ($50-$100)",
    "Moderate ($100-$200)",
    "Expensive ($200-$300)",
    "Very Expensive (>$300)",
)
PRICE_CUTS = (20, 50, 100, 200, 300)

GUEST_FEE_RATE = 0.15
HOST_SHARE = 0.90
DAYS_PER_MONTH = 30
MONTHS_PER_YEAR = 12


def all_price_bands() -> Column:
    """Return the price band labels as an array, cheapest first."""
    return collection_literal(PRICE_BANDS, "array<string>")


def price_band(price: Column, tolerance: float = 0.0) -> Column:
    """Return a price's band label, with each band threshold lowered by ``tolerance``."""
    band_index = sum(
        (price >= threshold - tolerance).cast("int") for threshold in PRICE_CUTS
    )
    return F.get(all_price_bands(), band_index)


def stay_quote(
    price: Column, nights: Column, fee_rate: float = GUEST_FEE_RATE
) -> dict[str, Column]:
    """Compute the unrounded ``base_price``, ``service_fee`` and ``total_price`` for a stay."""
    base_price = price * nights
    fee = base_price * fee_rate
    return {
        "base_price": base_price,
        "service_fee": fee,
        "total_price": base_price + fee,
    }


def price_label(name: Column | str, price: Column | str) -> Column:
    """Format a display label such as ``Early Spring: $120.00``."""
    return F.concat(
        name, F.lit(": $"), F.call_function("format_number", price, F.lit("0.00"))
    )


def occupancy_rate(unavailable_days: Column, available_days: Column) -> Column:
    """Compute the occupancy rate to two decimal places, treating unavailable days as booked."""
    total_days = unavailable_days.cast("long") + available_days
    return round_half_even(F.try_divide(unavailable_days, total_days), 2)


def monthly_earnings(price: Column, occupancy: Column) -> Column:
    """Compute the host's net monthly earnings, rounded to the cent."""
    return round_half_even(price * (occupancy * DAYS_PER_MONTH) * HOST_SHARE, 2)


def earnings_range(
    price: str, occupancy: str, monthly_earnings_col: str
) -> list[Column]:
    """Build aggregates over a listing's seasons: mean price and occupancy, min and max earnings."""
    return [
        F.avg(price).alias("avg_price"),
        (F.avg(occupancy) * 100).alias("avg_occupancy_pct"),
        F.min(monthly_earnings_col).alias("min_monthly"),
        F.max(monthly_earnings_col).alias("max_monthly"),
        (F.min(monthly_earnings_col) * MONTHS_PER_YEAR).alias("min_yearly"),
        (F.max(monthly_earnings_col) * MONTHS_PER_YEAR).alias("max_yearly"),
    ]
