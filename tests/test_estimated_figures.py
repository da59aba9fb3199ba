"""Tests that samples, splits and approximate aggregates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest

from staylake.models.features import assign_split
from staylake.plans.search import StayFilter
from staylake.queries import cleaning, maps, markets, models
from tests.made_up import collect_sorted_tuples

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def group_sorted_values(arrow_table, key, column):
    """Return the sorted non-null values of a column for each key."""
    groups = defaultdict(list)
    for row in arrow_table.select([key, column]).to_pylist():
        groups[row[key]] += [] if row[column] is None else [row[column]]
    return {name: sorted(values) for name, values in groups.items()}


def is_within_rank_error(estimate, values, rank, error):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    return min_rank <= max_rank and min_rank - error <= rank <= max_rank + error


def has_close_quartiles(row, values):
    n = len(values)
    return all(
        is_within_rank_error(row[q], values, p * n, 0.01 * n + 1)
        for q, p in QUARTILES.items()
    )


def is_plausible_sample_size(sample_size, total, fraction):
    return (
        abs(sample_size - total * fraction)
        <= 4 * math.sqrt(total * fraction * (1 - fraction)) + 1
    )


def test_approx_price_outlier_bounds(spark, data_dir, expected):
    prices = sorted(
        expected.relation("priced_listings")["parsed_price"].drop_null().to_pylist()
    )
    (row,) = cleaning.approx_price_outlier_bounds(spark, data_dir).collect()

    assert row.n == len(prices)
    assert has_close_quartiles(row, prices)
    margin = 1.5 * (row.q3 - row.q1)
    assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
    assert row.outliers == sum(
        not row.lower_fence <= price <= row.upper_fence for price in prices
    )


@pytest.mark.parametrize("room", ["bedrooms", "bathrooms"])
def test_approx_room_medians(spark, data_dir, expected, room):
    values_by_capacity = group_sorted_values(
        expected.relation("priced_listings"), "accommodates", room
    )
    rows = cleaning.approx_room_medians(spark, data_dir).collect()

    assert {row.accommodates for row in rows} == set(values_by_capacity) - {None}
    for row in rows:
        values = values_by_capacity[row.accommodates]
        median = row[f"median_{room}"]
        n = len(values)
        assert row[f"known_{room}"] == n
        if n:
            assert is_within_rank_error(
                median, values, math.ceil(n / 2), math.ceil(n / 1e4)
            )
        else:
            assert median is None


def test_approx_neighbourhood_quartiles(spark, data_dir, expected):
    priced_listings = expected.query(
        "FROM silver_listings WHERE price_float IS NOT NULL", "silver_listings"
    )
    prices = group_sorted_values(priced_listings, "neighbourhood_id", "price_float")
    hosts = group_sorted_values(priced_listings, "neighbourhood_id", "host_id")
    rows = markets.approx_neighbourhood_quartiles(spark, data_dir).collect()

    assert len(rows) == len(prices)
    for row in rows:
        values = prices[row.neighbourhood_id]
        assert (row.n, row.min_price, row.max_price) == (
            len(values),
            values[0],
            values[-1],
        )
        assert has_close_quartiles(row, values)
        assert row.hosts == pytest.approx(
            len(set(hosts[row.neighbourhood_id])), rel=0.05, abs=2
        )


def test_stratified_city_sample_and_derived_maps(spark, data_dir, expected):
    mart = expected.relation("gold_listings_aggregated")
    sample = maps.sample_by_city(spark, data_dir).toArrow()

    sample_counts = Counter(sample["city_name"].to_pylist())
    for city, total in Counter(mart["city_name"].to_pylist()).items():
        assert is_plausible_sample_size(
            sample_counts[city], total, 0.6 if city in ("Madrid", "Barcelona") else 0.9
        )

    markers_df = maps.hotspot_markers(spark, data_dir, StayFilter(), sample=True)
    assert collect_sorted_tuples(markers_df, "id") == sorted(
        (listing_id,) for listing_id in sample["id"].to_pylist()
    )

    prices = group_sorted_values(sample, "neighbourhood_id", "price_float")
    estimates = maps.sampled_price_map(spark, data_dir).collect()
    listing_counts = Counter(mart["neighbourhood_id"].to_pylist())
    assert {row.neighbourhood_id: row.listings for row in estimates} == listing_counts
    for row in estimates:
        sampled_prices = prices.get(row.neighbourhood_id, [])
        assert row.sampled == len(sampled_prices)
        assert row.mean_price == (
            pytest.approx(fmean(sampled_prices)) if sampled_prices else None
        )
        if row.sampled >= 30:
            population = group_sorted_values(mart, "neighbourhood_id", "price_float")[
                row.neighbourhood_id
            ]
            assert abs(row.mean_price - fmean(population)) <= 5 * pstdev(
                population
            ) / math.sqrt(row.sampled)


def test_train_test_split_depends_only_on_key(spark, data_dir, expected):
    split_df = models.train_test_split(spark, data_dir)
    rows = split_df.toArrow()

    assert rows.num_rows == expected.relation("price_features").num_rows
    for splits in [
        rows["split"].to_pylist(),
        *group_sorted_values(rows, "season", "split").values(),
    ]:
        assert is_plausible_sample_size(splits.count("test"), len(splits), 0.2)

    listing_splits = [
        set(splits)
        for splits in group_sorted_values(rows, "id", "listing_split").values()
    ]
    assert all(len(splits) == 1 for splits in listing_splits)
    assert is_plausible_sample_size(
        listing_splits.count({"test"}), len(listing_splits), 0.2
    )

    subset_df = spark.createDataFrame(rows.slice(10)).repartition(5)
    assert subset_df.filter(assign_split() != subset_df.split).isEmpty()
