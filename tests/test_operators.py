"""Tests for generic DataFrame operators against plain Python, using skewed, multi-partition data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.operators import keys, lookups, outliers, quantiles, ranking
from staylake.operators.dimensions import build_dimension, replace_with_surrogate_key
from staylake.operators.imputation import fill_from_medians, group_medians
from staylake.operators.joins import left_join_by_entity, split_by_keys
from tests.made_up import table, collect_sorted_tuples


@pytest.fixture(scope="module")
def measurements():
    rng = random.Random(1)
    samplers = [
        lambda: float(rng.randint(1, 5)),
        lambda: 100 + rng.random() / 50,
        lambda: rng.gauss(0, 1) * 10 ** rng.randint(-8, 12),
        lambda: rng.choice([None, 0.0, -0.0]),
    ]
    groups = ["hot"] * 12 + [None, *"abcdefghijklmnopqrstuvw"]
    rows = [(rng.choice(groups), rng.choice(samplers)()) for _ in range(1500)]
    return [
        (row_id, *row)
        for row_id, row in enumerate([*rows, ("one", 3.0), ("none", None)])
    ]


@pytest.fixture
def measured(spark, measurements, as_on_a_cluster):
    return table(spark, "id int, site string, depth double", measurements)


def non_null_depths_by_site(measurements):
    values = defaultdict(list)
    for _, site, depth in measurements:
        if depth is not None:
            values[site].append(depth)
    return {site: sorted(depths) for site, depths in values.items()}


def test_discrete_quantiles_are_exact(measured, measurements):
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "most": 1.0}
    actual_rows = quantiles.discrete_quantiles(
        measured, ["depth"], probabilities, by=["site"]
    ).collect()

    assert {
        row.site: [row.n, *(row[name] for name in probabilities)] for row in actual_rows
    } == {
        site: [
            len(v),
            *(v[max(math.ceil(p * len(v)), 1) - 1] for p in probabilities.values()),
        ]
        for site, v in non_null_depths_by_site(measurements).items()
    }


def test_interpolated_quantiles_match_numpy(measured, measurements):
    actual_rows = quantiles.interpolated_quantiles(
        measured, ["depth"], by=["site"]
    ).collect()

    assert {row.site: [row.q1, row.median, row.q3] for row in actual_rows} == {
        site: pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-12)
        for site, values in non_null_depths_by_site(measurements).items()
    }


def test_rows_are_numbered_across_partitions(measured, measurements):
    numbered_df = ranking.number_rows(measured, [F.desc("id")], total="total")

    count = len(measurements)
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    expected_rows = [(row_id, count - row_id, count) for row_id in range(count)]
    assert (
        collect_sorted_tuples(numbered_df, "id", "position", "total") == expected_rows
    )


def test_row_numbers_start_at_one_in_each_group(measured, measurements):
    numbered_df = ranking.number_rows_within(measured, ["site"], ["id"])

    site_counts, expected_rows = defaultdict(int), []
    for row_id, site, _ in measurements:
        site_counts[site] += 1
        expected_rows.append((row_id, site_counts[site]))
    assert collect_sorted_tuples(numbered_df, "id", "position") == expected_rows


def test_row_numbering_handles_empty_input(measured):
    assert (
        ranking.number_rows_within(measured.filter("id < 0"), ["site"], ["id"]).count()
        == 0
    )


def test_first_per_key_preserves_nulls(spark):
    df = table(
        spark,
        "host int, turn int, name string",
        [(1, 2, "b"), (1, 1, None), (2, 5, "c")],
    )
    assert collect_sorted_tuples(ranking.first_per_key(df, ["host"], ["turn"])) == [
        (1, 1, None),
        (2, 5, "c"),
    ]


@pytest.mark.parametrize("hot_rows", [100, 10_000], ids=["a hot key", "no hot key"])
def test_split_by_keys_separates_matched_and_unmatched_rows(
    measured, measurements, hot_rows
):
    keys_df = keys.count_keys(measured, ["site"]).filter(
        "site IS NULL OR site IN ('hot', 'a')"
    )
    matched_df, unmatched_df = split_by_keys(measured, keys_df, ["site"], hot_rows)

    assert collect_sorted_tuples(matched_df) == [
        row for row in measurements if row[1] in (None, "hot", "a")
    ]
    assert collect_sorted_tuples(unmatched_df) == [
        row for row in measurements if row[1] not in (None, "hot", "a")
    ]


def test_left_join_by_entity_matches_standard_left_join(spark):
    fact_rows = [(1, 1), (1, 1), (1, 2), (1, None), (2, 1), (None, 1)]
    facts_df = table(spark, "id int, period int", fact_rows)
    note_rows = [(1, 1, "a"), (1, 3, "b"), (1, None, "c"), (None, 1, "d")]
    notes_df = table(spark, "id int, period int, note string", note_rows)

    joined_df = left_join_by_entity(facts_df, notes_df, "id", ["period"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts_df.join(notes_df, ["id", "period"], "left")
    )


def test_dimension_assigns_last_surrogate_key_to_null(spark):
    df = table(spark, "kind string", [("b",), (None,), ("B",), ("b",), ("á",)])
    dimension_df = build_dimension(df, "kind", "kind_id")

    assert collect_sorted_tuples(dimension_df) == [
        (0, "B"),
        (1, "b"),
        (2, "á"),
        (3, None),
    ]
    assert collect_sorted_tuples(
        replace_with_surrogate_key(df, dimension_df, "kind")
    ) == [(0,), (1,), (1,), (2,), (3,)]


def test_imputes_nulls_with_group_lower_median(spark):
    observed_rows = [(2, 1.0), (2, 2.0), (2, 3.0), (2, 4.0), (None, 9.0)]
    df = table(
        spark,
        "guests int, beds double",
        [*observed_rows, (2, None), (3, None), (None, None)],
    )
    imputed_df = fill_from_medians(
        df, group_medians(df, ["beds"], "guests"), ["beds"], "guests"
    )

    assert collect_sorted_tuples(imputed_df.filter("beds_imputed")) == [(2, 2.0, True)]
    assert collect_sorted_tuples(imputed_df.filter("beds IS NULL"), "guests") == [
        (None,),
        (3,),
    ]


def test_replaces_iqr_outliers_with_median(spark):
    df = table(
        spark, "price double", [(10.0,), (20.0,), (30.0,), (40.0,), (1000.0,), (None,)]
    )
    bounds = outliers.exact_fences(df, "price")

    assert bounds == outliers.IqrBounds(q1=20, median=30, q3=40, lower=-10, upper=70)
    actual_rows = collect_sorted_tuples(df.select(bounds.repair(F.col("price"))))
    assert actual_rows == [(None,), (10,), (20,), (30,), (30,), (40,)]


def test_outlier_detection_handles_all_null_and_constant_columns(spark):
    df = table(spark, "id int, price double, beds int", [(1, None, 2), (2, None, 2)])
    flagged_df = outliers.flag_outliers(
        df, {"price_z": "price", "beds_z": "beds"}, "id"
    )

    assert outliers.exact_fences(df, "price") == outliers.approximate_fences(
        df, "price"
    )
    assert (
        collect_sorted_tuples(flagged_df, "price_z", "beds_z", "entity_outlier")
        == [(None, None, False)] * 2
    )


def test_finds_null_duplicate_and_conflicting_keys(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (3, None), (3, None), (None, "a")]
    violations_df = keys.find_key_violations(
        table(spark, "code int, text string", rows), ["code"]
    )

    assert collect_sorted_tuples(violations_df) == [
        (None, 1, 1, "null_key"),
        (2, 2, 1, "repeat"),
        (3, 3, 2, "conflict"),
    ]


def test_find_orphans_compares_ids_exactly_and_ignores_nulls(spark):
    child_df = table(spark, "owner bigint", [(2**60,), (2**60 + 1,), (None,)])
    parent_df = table(spark, "id bigint", [(2**60,), (None,)])

    assert collect_sorted_tuples(
        keys.find_orphans(child_df, parent_df, ["owner"], ["id"])
    ) == [(2**60 + 1,)]


def test_only_small_lookups_are_broadcast(spark, as_on_a_cluster, configure, capsys):
    def explain_join(broadcast_limit):
        configure({lookups.BROADCAST_LIMIT_SETTING: broadcast_limit})
        spark.range(10).join(lookups.prepare_lookup(spark.range(1000)), "id").explain()
        return capsys.readouterr().out

    assert "BroadcastHashJoin" in explain_join(1_000_000)
    assert "Broadcast" not in explain_join(100)


@pytest.mark.parametrize("hot_rows", [3, 100])
def test_split_by_large_key_set_avoids_sort(spark, as_on_a_cluster, capsys, hot_rows):
    keys_df = table(spark, "id bigint, row_count bigint", [(1, 1), (2, 3)])
    splits = split_by_keys(spark.range(4), keys_df, ["id"], hot_rows)
    for df in splits:
        df.explain()

    assert "Sort" not in capsys.readouterr().out
    assert [collect_sorted_tuples(df) for df in splits] == [[(1,), (2,)], [(0,), (3,)]]
