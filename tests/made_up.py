"""Builders for small raw test tables. All people, listings and texts, valid or not, are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylake import schemas
from staylake.functions.periods import SEASONS
from staylake.functions.pricing import PRICE_BANDS
from staylake.session import create_small_df
from staylake.sources.inputs import INPUT_SCHEMAS

NAN = float("nan")
HUGE_ID = 2**60


def table(spark: SparkSession, ddl: str, rows) -> DataFrame:
    return create_small_df(spark, list(rows), StructType.fromDDL(ddl))


def records(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_parquet(path: Path, schema: StructType, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_inputs(input_dir: Path, **tables) -> str:
    """Write the raw input tables. Rules and boundaries have defaults; the rest default to empty."""
    tables = {"amenity_rules": AMENITY_RULES, "boundaries_raw": BOUNDARIES, **tables}
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(input_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(input_dir)


def make_listing(listing_id, quarter="Q1", year=24, **overrides) -> dict:
    defaults = {
        "city": "Madrid",
        "neighbourhood_cleansed": "Centro",
        "latitude": 40.41,
        "longitude": -3.71,
        "name": "Attic",
        "host_id": 7,
        "host_identity_verified": "t",
        "room_type": "Entire home/apt",
        "accommodates": 4,
        "bedrooms": 2.0,
        "bathrooms_text": "1 bath",
        "minimum_nights": 1,
        "maximum_nights": 30,
        "amenities": '["Wireless"]',
        "price": "$100.00",
    }
    return {"id": listing_id, "quarter": quarter, "year": year, **defaults, **overrides}


def listings(spark: SparkSession, *rows: dict) -> DataFrame:
    return records(spark, schemas.LISTINGS_RAW, rows)


def square_ring_wkt(west: float, south: float, side: float) -> str:
    unit_ring = [(0, 0), (0.5, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    vertices = (f"{west + x * side:.4f} {south + y * side:.4f}" for x, y in unit_ring)
    return f"({', '.join(vertices)})"


AMENITY_RULES = [
    dict(zip(schemas.AMENITY_RULES.names, rule))
    for rule in [
        (9, "Kitchen", "Dish dryer"),
        (2, "Laundry", "Dryer"),
        (1, "Bathroom", "Hair dryer"),
        (3, "Network", "Wireless"),
        (4, "Media", "Flix+"),
        (5, "Média", "CAFÉ"),
        (6, "Outdoors", "terrace"),
        (7, "Media", "tv"),
        (8, "Other", "spare"),
        (10, "Laundry", "dryer"),
        (11, "Children", "kids' books"),
        (12, "Bedroom", "pillow"),
    ]
]

_POLYGON_WITH_HOLE = f"POLYGON ({square_ring_wkt(-3.72, 40.4, 0.02)}, {square_ring_wkt(-3.715, 40.405, 0.005)})"
_SINGLE_PART_MULTIPOLYGON = f"MULTIPOLYGON (({square_ring_wkt(-4.43, 36.71, 0.03)}))"
_MULTIPOLYGON_WITH_EXCLAVE = f"multipolygon(({square_ring_wkt(-3.705, 40.4, 0.02)}) ,\n({square_ring_wkt(-3.72, 40.425, 0.01)}))"
BOUNDARIES = [
    dict(zip(schemas.BOUNDARIES_RAW.names, boundary))
    for boundary in [
        (3, "Centro", "", _POLYGON_WITH_HOLE, "Madrid"),
        (5, "CENTRO", 'The "old", town', _SINGLE_PART_MULTIPOLYGON, "Malaga"),
        (8, "L'Àrea (Nord)", None, _MULTIPOLYGON_WITH_EXCLAVE, "Madrid"),
        (
            9,
            "Puerto ",
            "East",
            f"POLYGON({square_ring_wkt(-4.41, 36.71, 0.03)})",
            "Malaga",
        ),
        (10, "Empty", None, "MULTIPOLYGON EMPTY", "Madrid"),
        (11, "Cut", None, "MULTIPOLYGON (((-3.7 40.4, -3.6 40.4, -3.6", "Madrid"),
        (12, "Point", None, "POINT (1 2)", "Malaga"),
        (13, "Solid", None, "POLYGON ((0 0 1, 1 0 1, 1 1 1, 0 0 1))", "Malaga"),
        (14, "Pole", None, "POLYGON ((0 89, 1 89, 2 89, 1 90, 0 89))", "Nowhere"),
        (15, "Sliver", None, "POLYGON ((1e0 1, 2 2, 1 1))", "Nowhere"),
        (
            16,
            "Plaza",
            None,
            f"POLYGON ({square_ring_wkt(-0.02, -0.02, 0.04)})",
            "Valdorna",
        ),
        (17, "★", None, f"POLYGON ({square_ring_wkt(-3.72, 40.4, 0.04)})", "Madrid"),
    ]
]

_PLACES = {
    "Madrid": (
        -3.72,
        40.4,
        ["Centro", "centro!", "L'Àrea (Nord)", "Empty", "Cut", "", "Puerto "],
    ),
    "Malaga": (
        -4.43,
        36.71,
        ["Puerto ", "Puerto ", "Point", "Solid", "Puerto", "Centro"],
    ),
    "Valdorna": (-0.02, -0.02, ["Plaza", "Plaza", "L'Àrea (Nord)"]),
}
_PERIODS = [
    ("Q4", 23),
    ("Q1", 24),
    ("Q2", 24),
    ("Q3", 24),
    ("Q4", 24),
    ("T2", 24),
    ("", 9),
]
_ROOM_TYPES = ["Entire home/apt", "Entire home/apt", "Private room"]
_AMENITIES = [
    "Wireless",
    "Roof terrace",
    "Hair dryer",
    "Dish  dryer",
    "TV with Flix+, news",
    "Spare pillow",
    "Fibre \\u2013 88 Mbit\\/s",
    '24\\" tv',
    " CAFÉ corner\t",
    "Kids' books",
    "Pillow",
    "",
    "茶 tv",
]

# Maps each column to (typical values, edge-case values).
_VALUES_BY_COLUMN = {
    "name": (
        ["Attic", "Loft"],
        [None, " Ático, 2 hab. ★ ", "é <b>m²</b>\t\n", "", "дом 🏠"],
    ),
    "description": (["Near the park."], [None, "long, text! " * 2000, " x\u000b"]),
    "picture_url": (["a.jpg", "b.jpg", None], [""]),
    "host_id": ([7, 7, 8, 2**33], [None]),
    "host_name": (["Ana", "Bo"], [None]),
    "host_about": (["Hello", "It's me"], [None]),
    "host_since": (
        ["2016-03-09"],
        [None, "2023-02-29", "2016-3-9", "2016-03-09\n", "1500-01-01"],
    ),
    "last_scraped": (["2024-01-01", "2024-01-02"], [None]),
    "host_response_time": (["within an hour"], [None, ""]),
    "host_is_superhost": (["t", "f"], [None, "T", "unknown"]),
    "host_identity_verified": (["t", "f"], [None, "yes"]),
    "property_type": (["Flat", "flat", "Ático"], [None]),
    "room_type": (_ROOM_TYPES, [None, "All", ""]),
    "accommodates": ([2, 4, 4], [None, 0, 51, 2**40]),
    "bedrooms": ([1.0, 2.0, 3.0], [None, NAN, 2.5, -0.5, 40.0, 1e12]),
    "bathrooms_text": (
        ["1 bath", "2.5 baths"],
        [None, "Half-bath", "٣ baths", "9" * 12],
    ),
    "minimum_nights": ([1, 2, 3], [None, -1, 60, 2**40]),
    "maximum_nights": ([5, 30, 1125], [None, 2, 2**31 - 1]),
    "review_scores_rating": ([4.0, 4.5, 5.0], [None, NAN]),
    "price": (
        [f"${amount}.00" for amount in range(40, 260, 10)] + ["$99.99", "$100.125"],
        [None, "", "on request", "95,00 €", "$12,000.00", " 120 "]
        + ["-5", "$0.00", "1e2", "80\n", "7."],
    ),
}


def write_edge_case_inputs(input_dir: Path, seed: int = 5) -> str:
    """Write raw tables of a few hundred rows where about one value in eight is an edge case."""
    rng = random.Random(seed)
    ids = [*range(1, 90), *range(HUGE_ID, HUGE_ID + 90)]
    rows = [
        row for listing_id in ids for row in _generate_listing_history(rng, listing_id)
    ]
    rows += rng.sample(rows, 30)
    rows += [{**row, "license": "second scrape"} for row in rng.sample(rows, 12)]
    rows += [{**row, "city": "Sevilla"} for row in rng.sample(rows, 12)]
    rows += [{**row, "id": None} for row in rng.sample(rows, 4)] * 2
    blocked = [
        {"id": row["id"], "city": row["city"]} for row in rows[-14:-8] + rows[:3]
    ]
    rng.shuffle(rows)

    requests = [_generate_request(rng, request_id) for request_id in range(120)]
    return write_inputs(
        input_dir,
        listings_raw=rows,
        blocked_listings=blocked,
        calendar_raw=[
            _generate_calendar_row(rng, rng.choice([*ids, 999])) for _ in range(2500)
        ],
        host_scenarios=[
            _generate_host_scenario(rng, scenario_id) for scenario_id in range(60)
        ],
        search_requests=requests + requests[::9],
    )


def _generate_listing_history(rng: random.Random, listing_id: int) -> list[dict]:
    city = rng.choice(["Madrid", "Madrid", "Madrid", "Malaga", "Valdorna"])
    west, south, neighbourhoods = _PLACES[city]
    coordinates = {
        "longitude": west + rng.random() / 30,
        "latitude": south + rng.random() / 30,
    }
    rows = []
    for quarter, year in rng.sample(_PERIODS, rng.randint(1, 6)):
        values = {
            column: rng.choice(pools[rng.random() < 1 / 8])
            for column, pools in _VALUES_BY_COLUMN.items()
        }
        amenities = '["' + '", "'.join(rng.choices(_AMENITIES, k=8)) + '"]'
        values["amenities"] = rng.choice([amenities] * 6 + [amenities[:25], "[]", None])
        values["neighbourhood_cleansed"] = rng.choice(neighbourhoods * 3 + [None])
        values |= coordinates | rng.choice(
            [{}] * 30 + [{"latitude": None}, {"latitude": 400.0}]
        )
        rows.append(make_listing(listing_id, quarter, year, city=city, **values))
    return rows


def _generate_calendar_row(rng: random.Random, listing_id: int) -> dict:
    return {
        "listing_id": listing_id,
        "season": rng.choice([*SEASONS, *SEASONS, "early spring", None]),
        "available": rng.choice(["t", "f", "t", "f", "T", "", None]),
        "date": rng.choice([None, 0, *range(1, 40)]),
        "city": "Madrid",
    }


def _generate_host_scenario(rng: random.Random, scenario_id: int) -> dict:
    locations = [
        ("Madrid", "centro"),
        ("Madrid", "l'àrea nord"),
        ("Malaga", "puerto "),
    ] * 2
    locations += [("Valdorna", "plaza"), ("Malaga", "centro"), ("Madrid", None)]
    room_type = rng.choice([*_ROOM_TYPES, *_ROOM_TYPES, "Tent", None])
    values = (
        scenario_id,
        *rng.choice(locations),
        room_type,
        rng.choice([2, 50]),
        1,
        1,
        0,
        1,
    )
    return dict(zip(schemas.HOST_SCENARIOS.names, values))


def _generate_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": datetime.datetime(2024, 1, 1)
        + datetime.timedelta(hours=request_id),
        "city_name": rng.choice(["Madrid", "Madrid", "Malaga", "All", "Oslo"]),
        "neighbourhood": rng.choice([None, None, "All", "centro", "l'àrea nord"]),
        "season": rng.choice([None, "All", SEASONS[0], SEASONS[3]]),
        "room_type": rng.choice([None, "All", *_ROOM_TYPES]),
        "price_range": rng.choice([None, None, "All", PRICE_BANDS[3]]),
        "guests": rng.choice([2, 4, 4, 9]),
        "nights": rng.choice([1, 3, 5, 30]),
        "sort_by": rng.choice(["price", "rating", None, "newest"]),
        "page_offset": rng.choice([0, 0, 0, 3, 10, -2, 2**31 - 1]),
        "page_size": rng.choice([1, 5, 10, 0, 2**31 - 1]),
    }
