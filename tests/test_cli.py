"""End-to-end CLI tests, from raw input files to earnings estimates."""

import json
import shutil

import pytest

from staylake import schemas
from staylake.cli import main
from staylake.streaming.listings import availability_table
from tests.compare import SqlOracle, assert_same_rows
from tests.made_up import make_listing, write_parquet


@pytest.fixture(scope="module")
def root(spark, odd_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    main(["build", f"--inputs={odd_dir}", f"--warehouse={warehouse_dir}"], spark)
    return warehouse_dir


@pytest.fixture(scope="module")
def odd(odd_dir):
    return SqlOracle(odd_dir)


@pytest.fixture
def run(spark, root):
    return lambda *args: main([*map(str, args), f"--warehouse={root}"], spark)


@pytest.fixture
def result_of(spark, run, tmp_path):
    def run_and_read(*args):
        run(*args, "--output", tmp_path / "result")
        return spark.read.parquet(str(tmp_path / "result"))

    return run_and_read


@pytest.mark.parametrize("command", ["build", "rebuild", "block"])
def test_build_commands(result_of, odd_dir, odd, command):
    assert_same_rows(
        result_of(command, "--inputs", odd_dir), odd.relation("build_warehouse")
    )


def test_read_commands_do_not_modify_tables_after_append(
    spark, root, odd_dir, tmp_path
):
    warehouse_copy = shutil.copytree(root, tmp_path / "copy")
    batch_path = tmp_path / "new.parquet"
    write_parquet(batch_path, schemas.LISTINGS_RAW, [make_listing(1, year=30)])
    main(
        [
            "append",
            str(batch_path),
            f"--inputs={odd_dir}",
            f"--warehouse={warehouse_copy}",
        ],
        spark,
    )
    files_before = set(warehouse_copy.rglob("*"))

    for args in (["search"], ["map"], ["choices"], ["report", "seasons"]):
        main([*args, f"--warehouse={warehouse_copy}"], spark)
    with pytest.raises(FileExistsError):
        main(["build", f"--inputs={odd_dir}", f"--warehouse={warehouse_copy}"], spark)
    assert set(warehouse_copy.rglob("*")) == files_before


def test_choices(result_of, odd):
    assert_same_rows(result_of("choices"), odd.relation("search_facets"))


def test_neighbourhoods(result_of, odd):
    expected = odd.query(
        "FROM city_neighbourhoods WHERE city_name = 'Madrid'", "city_neighbourhoods"
    )
    assert_same_rows(result_of("neighbourhoods", "--city=Madrid"), expected)


def test_search(result_of, odd):
    filters = [
        "--city=Madrid",
        "--room-type=Entire home/apt",
        "--price-range=Moderate ($100-$200)",
    ]
    results_df = result_of(
        "search", *filters, "--guests=4", "--nights=3", "--sort-by=price"
    )
    assert_same_rows(results_df, odd.relation("search_listings"))


def test_map(result_of, odd):
    markers_df = result_of(
        "map", "--city=Madrid", "--guests=4", "--nights=3", "--markers"
    )
    assert_same_rows(markers_df, odd.relation("hotspot_markers"))


def test_report(result_of, odd):
    assert_same_rows(result_of("report", "hosts"), odd.relation("host_portfolios"))


def test_audit(result_of, odd_dir, odd):
    usage_df = result_of("audit", "rule-usage", "--inputs", odd_dir)
    assert_same_rows(usage_df, odd.relation("amenity_rule_usage"))


def test_export(run, odd, tmp_path):
    run("export", "geojson", tmp_path / "shapes")

    files = (tmp_path / "shapes").glob("*.json")
    features = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(features) == odd.relation("silver_neighbourhoods").num_rows
    assert {tuple(feature) for feature in features} == {
        ("type", "properties", "geometry")
    }


def test_estimates_require_trained_models(spark, run, result_of, odd_dir, tmp_path):
    scenarios_path = f"{odd_dir}/host_scenarios.parquet"
    with pytest.raises(FileNotFoundError, match="No model"):
        run("estimate", scenarios_path)

    for model in ("price", "occupancy"):
        run("train", model, "--trees=2", "--max-depth=2")
    estimates = result_of("estimate", scenarios_path).collect()

    expected_statuses = {"ok", "unknown_neighbourhood", "no_location", "unseen_level"}
    assert {row.status for row in estimates} == expected_statuses
    assert all(
        (row.status == "ok") == (row.min_monthly is not None) for row in estimates
    )
    run("forecast", scenarios_path, "--output", tmp_path / "seasons")
    assert spark.read.parquet(str(tmp_path / "seasons")).count() == 4 * len(estimates)


def test_tune(result_of):
    grid = ["--max-depth", 1, "--learning-rate", 0.1, "--trees", 1, 2, "--subsample", 1]
    assert result_of("tune", "price", *grid).count() == 2
