"""Command-line interface for building the warehouse, training models and running queries."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylake import schemas
from staylake.functions.geometry import CITY_CENTERS, Centers
from staylake.functions.json_text import maps_as_json
from staylake.models.estimates import Estimator, known_places
from staylake.models.features import candidate_rows
from staylake.models.regressor import Boosting, Regressor
from staylake.models.store import ModelStore
from staylake.models.training import TARGETS
from staylake.models.tuning import DEFAULT_GRIDS, Grid, cross_validate
from staylake.plans import price_map, search
from staylake.plans.building import WarehouseBuilder
from staylake.plans.cleaning import clean_export
from staylake.plans.refresh import refresh_map_mart
from staylake.plans.reports import AUDITS, REPORTS
from staylake.plans.search_requests import process_search_requests
from staylake.plans.warehouse import (
    BRONZE,
    CITIES,
    EARNINGS_MART,
    LISTINGS,
    MAP_MART,
    NEIGHBOURHOODS,
    ROOM_TYPES,
    SEARCH_MART,
    TABLES,
    BuildOptions,
    Warehouse,
)
from staylake.scratch import materialize
from staylake.session import create_small_df, start_session
from staylake.sources.commits import CommitFolder
from staylake.sources.database import Database
from staylake.sources.exports import write_flat_json, write_geojson
from staylake.sources.inputs import Inputs
from staylake.streaming import listings, requests
from staylake.streaming.arrivals import FileStreamSource

logger = logging.getLogger(__name__)

Settings = TypeVar("Settings")

STREAMS = (
    "bronze",
    "current-listings",
    "prices",
    "availability",
    "quotes",
    "estimates",
)


def build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build missing tables without overwriting existing ones."""
    _create_builder(warehouse, args).build()
    return warehouse.row_counts()


def rebuild(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild stale silver and gold tables."""
    _create_builder(warehouse, args).rebuild(args.afresh)
    return warehouse.row_counts()


def append(warehouse: Warehouse, args: Namespace) -> None:
    """Append a batch of listing snapshots to bronze."""
    _create_builder(warehouse, args).append(
        _read_parquet(warehouse, schemas.LISTINGS_RAW, args.delivery)
    )


def block(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Apply the input block list to existing rows and update every layer."""
    builder = _create_builder(warehouse, args)
    builder.apply_block_list(builder.inputs.read("blocked_listings"))
    return warehouse.row_counts()


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Merge new bronze rows into the map mart without rebuilding silver."""
    refresh_map_mart(_create_builder(warehouse, args))


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean an exported bronze snapshot without a warehouse."""
    return clean_export(
        args.snapshot, spark.read.schema(schemas.AMENITY_RULES).parquet(args.rules)
    )


def report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a neighbourhood, market or host report."""
    return REPORTS[args.name](warehouse)


def audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Validate the warehouse against the raw tables."""
    return AUDITS[args.name](
        warehouse, Inputs(warehouse.spark, args.inputs, args.boundary_csv)
    )


def list_choices(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """List the valid values for the search and map filters."""
    choices_df = search.form_choices(
        *warehouse.tables(CITIES, ROOM_TYPES, LISTINGS, SEARCH_MART)
    )
    return choices_df.orderBy("facet", "position")


def list_neighbourhoods(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List neighbourhoods, optionally filtered by city."""
    neighbourhoods_df = search.neighbourhoods_by_city(
        *warehouse.tables(NEIGHBOURHOODS, CITIES)
    )
    return (
        search.StayFilter(args.city_name)
        .apply(neighbourhoods_df)
        .orderBy("city_name", "neighbourhood")
    )


def find_stays(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Return ranked offers that match the filters, with price quotes."""
    offers_df = warehouse.table(SEARCH_MART)
    filters = _apply_overrides(search.StayFilter(), args)
    if args.page_size is None:
        return search.search_offers(offers_df, filters, args.sort_by)
    return search.search_page(
        offers_df, filters, args.sort_by, args.page_offset, args.page_size
    )


def answer(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Process a batch of search requests."""
    requests_df = _read_parquet(warehouse, schemas.SEARCH_REQUESTS, args.requests)
    return process_search_requests(warehouse.table(SEARCH_MART), requests_df)


def draw_map(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build the neighbourhood choropleth or listing markers for the price map."""
    mart_df = warehouse.table(MAP_MART)
    filters = _apply_overrides(search.StayFilter(), args)
    if args.markers:
        return maps_as_json(price_map.listing_markers(mart_df, filters, args.sample))
    boundaries_df = warehouse.table(NEIGHBOURHOODS)
    return price_map.neighbourhood_choropleth(
        mart_df, boundaries_df, filters, args.sample
    )


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train a model, log its test set metrics and save it."""
    models_dir = _resolve_models_folder(warehouse, args)
    params = _apply_overrides(Boosting(), args)
    ModelStore(warehouse, models_dir, params, _resolve_city_centers(args)).train(
        TARGETS[args.model]
    )


def tune(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rank a model's hyperparameter combinations by cross-validation."""
    candidates_df = materialize(
        candidate_rows(warehouse.table(EARNINGS_MART), _resolve_city_centers(args))
    )
    return cross_validate(
        candidates_df,
        TARGETS[args.model],
        _apply_overrides(DEFAULT_GRIDS[args.model], args),
    )


def forecast(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Predict price, occupancy and monthly earnings for each host scenario and season."""
    scenarios_df = _read_parquet(warehouse, schemas.HOST_SCENARIOS, args.scenarios)
    return _load_estimator(warehouse, args).forecast(scenarios_df)


def estimate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Estimate earnings for host scenarios; the status column flags rows that cannot be scored."""
    scenarios_df = _read_parquet(warehouse, schemas.HOST_SCENARIOS, args.scenarios)
    estimates_df = _load_estimator(warehouse, args).estimate(scenarios_df)
    logger.info(
        "Homes by status: %s", dict(estimates_df.groupBy("status").count().collect())
    )
    return estimates_df


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Export a bronze snapshot, neighbourhood boundaries as GeoJSON or the map mart as JSON."""
    if args.what == "snapshot":
        warehouse.bronze.export_snapshot(args.folder)
    elif args.what == "geojson":
        write_geojson(warehouse.table(NEIGHBOURHOODS), args.folder)
    else:
        write_flat_json(warehouse.table(MAP_MART), args.folder)


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Write a mart to the table of the same name in a relational database."""
    database = Database(warehouse.spark, args.url)
    database.publish(
        warehouse.table(args.mart), args.mart.split(".")[1], args.mode, index="id"
    )


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    spark = warehouse.spark
    job_dir = f"{warehouse.root}/streams/{args.job}"
    source = FileStreamSource(
        spark, args.landing, f"{job_dir}/checkpoint", interval=args.interval
    )
    path = f"{job_dir}/table"
    blocked_df = create_small_df(spark, [], schemas.BLOCKED_LISTINGS)
    if args.blocked:
        blocked_df = _read_parquet(warehouse, schemas.BLOCKED_LISTINGS, args.blocked)
    match args.job:
        case "bronze":
            query = listings.start_bronze_load(source, blocked_df, warehouse.bronze)
        case "current-listings":
            table = listings.current_listings_table(spark, path)
            query = listings.start_current_listings(source, blocked_df, table)
        case "prices":
            table = listings.neighbourhood_prices_table(spark, path)
            query = listings.start_neighbourhood_prices(source, blocked_df, table)
        case "availability":
            query = listings.start_availability(
                source, listings.availability_table(spark, path)
            )
        case "quotes":
            table = requests.quotes_table(spark, path)
            query = requests.start_search_quotes(
                source, warehouse.table(SEARCH_MART), table
            )
        case "estimates":
            table = requests.estimates_table(spark, path)
            query = requests.start_earnings_estimates(
                source, _load_estimator(warehouse, args), table
            )
    query.awaitTermination()


def list_unused(warehouse: Warehouse, _: Namespace) -> None:
    """Print the directories of superseded or abandoned writes, which are safe to delete."""
    for name in [BRONZE, *TABLES]:
        for folder in CommitFolder(warehouse.spark, warehouse.path(name)).superseded():
            print(folder)


def _apply_overrides(defaults: Settings, args: Namespace) -> Settings:
    """Return a copy of the dataclass with fields overridden by the supplied CLI options."""
    options = {
        field.name: getattr(args, field.name, None) for field in fields(defaults)
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    return replace(defaults, **overrides)


def _resolve_models_folder(warehouse: Warehouse, args: Namespace) -> str:
    return args.models or f"{warehouse.root}/models"


def _load_estimator(warehouse: Warehouse, args: Namespace) -> Estimator:
    models_dir = _resolve_models_folder(warehouse, args)
    price_model, occupancy_model = (
        Regressor.load(warehouse.spark, f"{models_dir}/{name}") for name in TARGETS
    )
    return Estimator(
        known_places(warehouse, price_model.centers), price_model, occupancy_model
    )


def _create_builder(warehouse: Warehouse, args: Namespace) -> WarehouseBuilder:
    saved_options = BuildOptions.load(warehouse.spark, warehouse.root) or BuildOptions()
    inputs = Inputs(warehouse.spark, args.inputs, args.boundary_csv)
    return WarehouseBuilder(
        inputs, warehouse.root, _apply_overrides(saved_options, args)
    )


def _resolve_city_centers(args: Namespace) -> Centers:
    overrides = {
        city: (float(latitude), float(longitude))
        for city, latitude, longitude in args.center
    }
    return {**CITY_CENTERS, **overrides}


def _read_parquet(warehouse: Warehouse, schema: StructType, path: str) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)


def _add_input_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--inputs", required=True, help="folder of the raw tables")
    parser.add_argument("--boundary-csv", help="read the boundaries from this CSV file")
    return parser


def _add_build_options(parser: ArgumentParser) -> ArgumentParser:
    group = _add_input_options(parser).add_argument_group(
        "options that stay with the warehouse"
    )
    group.add_argument(
        "--pick", choices=["oldest", "newest"], help="snapshot shown in marts"
    )
    group.add_argument("--names-per-city", action=BooleanOptionalAction)
    group.add_argument("--exact-statistics", action=BooleanOptionalAction)
    return parser


def _add_filter_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--city", dest="city_name")
    parser.add_argument("--neighbourhood")
    parser.add_argument("--room-type")
    parser.add_argument("--guests", type=int)
    parser.add_argument("--nights", type=int)
    return parser


def _add_model_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--models", help="folder of the models; default: <warehouse>/models"
    )
    return parser


def _add_settings_options(
    parser: ArgumentParser, settings_cls: type, nargs: str | None
) -> ArgumentParser:
    parser.add_argument("model", choices=TARGETS)
    parser.add_argument(
        "--center",
        nargs=3,
        action="append",
        default=[],
        metavar=("CITY", "LATITUDE", "LONGITUDE"),
        help="the centre of a further market",
    )
    for name in (field.name for field in fields(settings_cls)):
        arg_type = type(getattr(Boosting(), name))
        parser.add_argument(f"--{name.replace('_', '-')}", type=arg_type, nargs=nargs)
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="staylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, warehouse=None)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
        return subparser

    _add_build_options(add_command("build", build))
    subparser = _add_build_options(add_command("rebuild", rebuild))
    subparser.add_argument(
        "--afresh", action="store_true", help="replace all of silver and gold"
    )
    _add_build_options(add_command("append", append)).add_argument("delivery")
    _add_build_options(add_command("block", block))
    _add_build_options(add_command("refresh", refresh))
    _add_input_options(add_command("audit", audit)).add_argument("name", choices=AUDITS)

    subparser = add_command("clean", clean, needs_warehouse=False)
    subparser.add_argument("snapshot", help="folder written by 'export snapshot'")
    subparser.add_argument(
        "--rules", required=True, help="Parquet table of amenity rules"
    )

    add_command("report", report).add_argument("name", choices=REPORTS)
    add_command("unused", list_unused)
    add_command("choices", list_choices)
    add_command("neighbourhoods", list_neighbourhoods).add_argument(
        "--city", dest="city_name"
    )
    add_command("answer", answer).add_argument("requests")
    _add_model_options(add_command("forecast", forecast)).add_argument("scenarios")
    _add_model_options(add_command("estimate", estimate)).add_argument("scenarios")

    subparser = _add_filter_options(add_command("search", find_stays))
    subparser.add_argument("--season")
    subparser.add_argument("--price-range")
    subparser.add_argument("--sort-by", choices=["price", "rating"])
    subparser.add_argument("--page-offset", type=int, default=0)
    subparser.add_argument("--page-size", type=int)

    subparser = _add_filter_options(add_command("map", draw_map))
    subparser.add_argument(
        "--sample", action="store_true", help="use only the city's sample"
    )
    subparser.add_argument(
        "--markers", action="store_true", help="list points instead of shapes"
    )

    _add_model_options(
        _add_settings_options(add_command("train", train), Boosting, nargs=None)
    )
    _add_settings_options(add_command("tune", tune), Grid, nargs="+")

    subparser = add_command("export", export)
    subparser.add_argument("what", choices=["snapshot", "geojson", "json"])
    subparser.add_argument("folder")

    subparser = add_command("publish", publish)
    subparser.add_argument(
        "mart", choices=[name for name in TABLES if name.startswith("gold.")]
    )
    subparser.add_argument("--url", required=True, help="JDBC address of the database")
    subparser.add_argument(
        "--mode", choices=["fail", "replace", "append"], default="fail"
    )

    subparser = _add_model_options(add_command("stream", stream))
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument("landing", help="folder in which Parquet files arrive")
    subparser.add_argument("--blocked", help="Parquet table of the listings to skip")
    subparser.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staylake").setLevel(logging.INFO)

    spark = spark or start_session()
    result_df = args.run(
        Warehouse(spark, args.warehouse) if args.warehouse else spark, args
    )
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=40)
