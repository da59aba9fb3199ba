"""Warehouse build orchestration: table dependencies and overwrite rules."""

import logging
import threading
from collections.abc import Callable
from contextlib import nullcontext
from operator import call

from pyspark.sql import DataFrame

from staylake.operators.layout import shuffled_once, estimate_sort_partitions
from staylake.plans import gold, silver
from staylake.plans.availability import calendar_counts
from staylake.plans.bronze import BronzeTable
from staylake.plans.cleaning import clean_snapshots
from staylake.plans.warehouse import (
    BRONZE,
    CALENDAR,
    CITIES,
    DATES,
    EARNINGS_MART,
    HOST_ACTIVITY,
    HOST_DETAILS,
    LISTINGS,
    MAP_MART,
    NEIGHBOURHOODS,
    PROPERTY_TYPES,
    ROOM_TYPES,
    SEARCH_MART,
    TABLES,
    UNMATCHED,
    BuildOptions,
    Warehouse,
    publish_table,
)
from staylake.scratch import materialize
from staylake.session import run_concurrently
from staylake.sources.inputs import Inputs
from staylake.sources.tables import WriteMode

logger = logging.getLogger(__name__)

_SNAPSHOTS, _MEMBERS = "snapshots", "members"
_STAR_SCHEMA_TABLES = [LISTINGS, CITIES, PROPERTY_TYPES, ROOM_TYPES, NEIGHBOURHOODS]
_MARTS = [MAP_MART, EARNINGS_MART, SEARCH_MART]


class WarehouseBuilder:
    """The single writer for the warehouse at ``root``.

    Each table records the bronze version it was built from. ``build`` only adds missing tables,
    so an interrupted build can be resumed and rerunning a completed one is a no-op. It raises
    rather than overwrite a stale table; use ``rebuild`` for that. ``options`` default to those
    the warehouse was built with, and mismatched options also raise.
    """

    def __init__(self, inputs: Inputs, root: str, options: BuildOptions | None = None):
        self.spark = inputs.spark
        self.inputs = inputs
        self.warehouse = Warehouse(self.spark, root)
        self.root = self.warehouse.root
        self.options = (
            options or BuildOptions.load(self.spark, self.root) or BuildOptions()
        )
        self._mode: WriteMode | None = None
        self._locks = {
            name: threading.Lock() for name in [BRONZE, _SNAPSHOTS, _MEMBERS, *TABLES]
        }
        self._derived: dict[str, tuple[object, DataFrame]] = {}

    def build(self) -> None:
        """Build all missing tables, running independent builds concurrently.

        The marts are built last and share one shuffle of the wide listing facts.
        """
        version = self.bronze().version()
        if self._mode is None and (stale := self.warehouse.out_of_date()):
            raise _stale_tables_error(*stale)
        self.tables(*(name for name in TABLES if name not in _MARTS))
        pending = [
            name for name in _MARTS if self.warehouse.stored(name).progress() != version
        ]
        with (
            shuffled_once(_build_denormalized_facts(self))
            if len(pending) > 1
            else nullcontext()
        ):
            self.tables(*pending)

    def rebuild(self, afresh: bool = False) -> None:
        """Replace stale tables. Safe to rerun if interrupted.

        ``afresh`` forces a full rebuild, for use after rules, boundaries, calendar or options change.
        """
        if afresh:
            self.bronze().advance_version()
            self.options.save(self.spark, self.root)
        builder = WarehouseBuilder(self.inputs, self.root, self.options)
        builder._mode = "replace"
        builder.build()

    def append(self, delivery: DataFrame, blocked: DataFrame | None = None) -> None:
        """Append listing snapshots to bronze without updating downstream tables."""
        self.warehouse.bronze.load(
            delivery, blocked or self.inputs.read("blocked_listings")
        )
        logger.info("Loaded a delivery into %s", BRONZE)

    def apply_block_list(self, blocked: DataFrame) -> None:
        """Apply ``blocked`` retroactively to all tables.

        Does not reread the raw listings. Safe to rerun if interrupted.
        """
        self.warehouse.bronze.apply_block_list(blocked)
        self.rebuild()

    def bronze(self) -> BronzeTable:
        """Return the bronze table, loading it from the raw listings if it is missing."""
        with self._locks[BRONZE]:
            if not self.warehouse.bronze.version():
                self.append(self.inputs.read("listings_raw"))
                self._derived.clear()
        return self.warehouse.bronze

    def snapshots(self) -> DataFrame:
        """Return the parsed bronze rows that have a price. The result is not persisted."""
        return self._once_per_version(_SNAPSHOTS, self.warehouse.snapshots)

    def dimension_members(self) -> DataFrame:
        """Return the members of the four small dimensions, computed in one scan of bronze."""
        return self._once_per_version(
            _MEMBERS, lambda: materialize(silver.dimension_members(self.snapshots()))
        )

    def cleaned(self) -> DataFrame:
        """Return the fully cleaned snapshots, which are persisted only as the listing facts."""
        snapshots = self.snapshots()
        rules = self.inputs.read("amenity_rules")
        return clean_snapshots(snapshots, rules, self.options.learn_repairs(snapshots))

    def table(self, name: str) -> DataFrame:
        """Return an up-to-date table, building it first if it is missing."""
        if name == BRONZE:
            return self.bronze().read()
        self.require_same_options()
        with self._locks[name]:
            version = self.bronze().version()
            built_version = self.warehouse.stored(name).progress()
            if built_version != version:
                if (
                    built_version is not None
                    and (self._mode or TABLES[name].if_exists) == "fail"
                ):
                    raise _stale_tables_error(name)
                self.store(name, TABLE_BUILDERS[name](self), self._mode, version)
            return self.warehouse.table(name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, building them concurrently where needed."""
        return run_concurrently(self.spark, self.table, names, at_once=len(names))

    def store(
        self, name: str, df: DataFrame, mode: WriteMode | None = None, version: int = 0
    ) -> None:
        """Write a table with ``publish_table``, defaulting to the current bronze version."""
        version = version or self.warehouse.bronze.version()
        publish_table(self.warehouse, name, df, self.table, mode, version)
        logger.info("Stored %s", name)

    def require_same_options(self) -> None:
        """Save the options for a new warehouse; raise if they differ from the stored options."""
        with self._locks[BRONZE]:
            stored = BuildOptions.load(self.spark, self.root)
            if stored is None:
                self.options.save(self.spark, self.root)
            elif stored != self.options:
                raise ValueError(
                    f"The warehouse was built with {stored}; rebuild it afresh"
                )

    def _once_per_version(
        self, name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        version = self.bronze().version()
        with self._locks[name]:
            if name not in self._derived or self._derived[name][0] != version:
                self._derived[name] = version, compute()
            return self._derived[name][1]


def _stale_tables_error(*stale: str) -> FileExistsError:
    return FileExistsError(
        f"Only a rebuild replaces what is out of date: {', '.join(stale)}"
    )


def _build_neighbourhoods(builder: WarehouseBuilder) -> DataFrame:
    boundaries_raw = builder.inputs.read("boundaries_raw")
    boundaries = silver.assign_boundary_ids(
        boundaries_raw, builder.options.names_per_city
    )
    return silver.neighbourhood_dimension(boundaries, builder.table(CITIES))


def _build_listing_facts(builder: WarehouseBuilder) -> DataFrame:
    dimension_names = [CITIES, PROPERTY_TYPES, ROOM_TYPES, DATES, NEIGHBOURHOODS]
    jobs = [builder.cleaned, lambda: builder.tables(*dimension_names)]
    cleaned, dimensions = run_concurrently(builder.spark, call, jobs)
    return silver.listing_facts(cleaned, *dimensions)


def _build_unmatched(builder: WarehouseBuilder) -> DataFrame:
    snapshots = builder.snapshots()
    boundaries = builder.inputs.read("boundaries_raw")
    return silver.unmatched_snapshots(
        snapshots, boundaries, builder.options.names_per_city
    )


def _build_denormalized_facts(builder: WarehouseBuilder) -> DataFrame:
    listings, *dimensions = builder.tables(*_STAR_SCHEMA_TABLES)
    return gold.denormalize_listings(
        listings, *dimensions, tasks=estimate_sort_partitions(listings)
    )


def _mart_builder(
    build: Callable[..., DataFrame], *dependencies: str
) -> Callable[[WarehouseBuilder], DataFrame]:
    """Return a function that builds a mart from the denormalized facts and ``dependencies``."""

    def build_mart(builder: WarehouseBuilder) -> DataFrame:
        listings, *tables = builder.tables(LISTINGS, *dependencies)
        num_partitions = estimate_sort_partitions(listings)
        return build(
            _build_denormalized_facts(builder),
            *tables,
            pick=builder.options.pick,
            tasks=num_partitions,
        )

    return build_mart


TABLE_BUILDERS: dict[str, Callable[[WarehouseBuilder], DataFrame]] = {
    CALENDAR: lambda builder: calendar_counts(builder.inputs.read("calendar_raw")),
    CITIES: lambda builder: silver.city_dimension(builder.dimension_members()),
    PROPERTY_TYPES: lambda builder: silver.property_type_dimension(
        builder.dimension_members()
    ),
    ROOM_TYPES: lambda builder: silver.room_type_dimension(builder.dimension_members()),
    DATES: lambda builder: silver.period_dimension(builder.dimension_members()),
    NEIGHBOURHOODS: _build_neighbourhoods,
    HOST_DETAILS: lambda builder: silver.host_dimension(builder.snapshots()),
    HOST_ACTIVITY: lambda builder: silver.host_activity_facts(
        builder.snapshots(), builder.table(DATES)
    ),
    LISTINGS: _build_listing_facts,
    UNMATCHED: _build_unmatched,
    MAP_MART: lambda builder: gold.map_mart(
        _build_denormalized_facts(builder), builder.options.pick
    ),
    EARNINGS_MART: _mart_builder(gold.earnings_mart, HOST_ACTIVITY, CALENDAR),
    SEARCH_MART: _mart_builder(gold.search_mart, HOST_DETAILS, HOST_ACTIVITY),
}
