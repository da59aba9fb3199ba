"""Registry of read-only warehouse reports and audits, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from staylake.plans import (
    audits,
    boundaries,
    comparisons,
    marker_clusters,
    markets,
    neighbourhoods,
    price_map,
)
from staylake.plans.warehouse import (
    EARNINGS_MART,
    HOST_ACTIVITY,
    HOST_DETAILS,
    LISTINGS,
    MAP_MART,
    SEARCH_MART,
    UNMATCHED,
    Warehouse,
)
from staylake.sources.inputs import Inputs

Report = Callable[[Warehouse], DataFrame]
Audit = Callable[[Warehouse, Inputs], DataFrame]


def _table_report(report: Callable[..., DataFrame], *table_names: str) -> Report:
    return lambda warehouse: report(*warehouse.tables(*table_names))


def _snapshot_audit(
    report: Callable[[DataFrame, DataFrame], DataFrame], raw_table: str
) -> Audit:
    return lambda warehouse, inputs: report(
        warehouse.snapshots(), inputs.read(raw_table)
    )


# Audits reconcile the warehouse against the raw tables.
AUDITS: dict[str, Audit] = {
    "funnel": audits.funnel,
    "calendar-orphans": audits.orphaned_calendars,
    "locations": _snapshot_audit(boundaries.located_snapshots, "boundaries_raw"),
    "rule-usage": _snapshot_audit(audits.rule_usage, "amenity_rules"),
    "uncategorized": _snapshot_audit(audits.uncategorized_tokens, "amenity_rules"),
}

REPORTS: dict[str, Report] = {
    "quarantine": lambda warehouse: warehouse.bronze.quarantine(),
    "unmatched": lambda warehouse: warehouse.table(UNMATCHED),
    "profiles": _table_report(neighbourhoods.profiles, EARNINGS_MART),
    "price-boxes": _table_report(neighbourhoods.price_boxes, EARNINGS_MART),
    "earnings": _table_report(markets.listing_earnings, EARNINGS_MART),
    "best-neighbourhoods": _table_report(markets.neighbourhood_ranking, EARNINGS_MART),
    "seasons": _table_report(markets.seasonal_trends, EARNINGS_MART),
    "price-bands": _table_report(markets.band_mix, SEARCH_MART),
    "best-value": _table_report(comparisons.value_for_money, SEARCH_MART),
    "competitors": _table_report(comparisons.closest_competitors, EARNINGS_MART),
    "price-changes": _table_report(markets.price_changes, LISTINGS),
    "hosts": _table_report(markets.portfolios, LISTINGS, HOST_DETAILS, HOST_ACTIVITY),
    "map-prices": _table_report(price_map.prices_for_every_filter, MAP_MART),
    "marker-cells": _table_report(marker_clusters.grid_clusters, MAP_MART),
    "marker-clusters": _table_report(marker_clusters.radius_clusters, MAP_MART),
    "dense-regions": _table_report(marker_clusters.dense_regions, MAP_MART),
}
