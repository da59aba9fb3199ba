"""Tests for single searches, pagination and batch search requests."""

import re

import pytest
from pyspark.sql import functions as F

from staylake.operators.ranking import first_rows
from staylake.plans.search import StayFilter, search_offers, search_page
from staylake.plans.search_requests import process_search_requests
from staylake.plans.warehouse import SEARCH_MART
from staylake.queries.workspace import get_builder
from tests.compare import SqlOracle, assert_same_rows
from tests.made_up import table, collect_sorted_tuples


@pytest.fixture
def builder(spark, odd_dir):
    return get_builder(spark, odd_dir)


@pytest.fixture
def offers(builder):
    return builder.table(SEARCH_MART)


def test_night_limits_are_inclusive(spark):
    limits_df = table(
        spark, "minimum_nights int, maximum_nights int", [(2, 5), (None, 9)]
    )
    assert [StayFilter(nights=n).apply(limits_df).count() for n in (1, 2, 5, 6)] == [
        0,
        1,
        1,
        0,
    ]


def test_filters_are_optional_and_accept_apostrophes(offers):
    assert (
        StayFilter(city_name="All", season=None).apply(offers).count() == offers.count()
    )
    filtered_df = StayFilter(neighbourhood="l'àrea nord").apply(offers)
    assert set(collect_sorted_tuples(filtered_df, "neighbourhood")) == {
        ("l'àrea nord",)
    }


def test_predicate_pushdown_and_column_pruning(offers, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    StayFilter(city_name="Madrid", guests=4, nights=3).apply(offers).select(
        "id"
    ).explain()
    plan = capsys.readouterr().out

    assert (
        "EqualTo(accommodates,4)" in plan
        and "LessThanOrEqual(minimum_nights,3)" in plan
    )
    assert "description" not in plan


@pytest.mark.parametrize("sort_by", ["price", None])
def test_pagination_has_no_overlaps_or_gaps(offers, sort_by):
    stay_filter = StayFilter(guests=4, nights=3)
    all_rows = collect_sorted_tuples(search_offers(offers, stay_filter, sort_by))
    pages = [
        search_page(offers, stay_filter, sort_by, *page)
        for page in [(0, 7), (7, 1000), (1007, 5)]
    ]

    assert len(all_rows) > 7
    assert [row for page in pages for row in collect_sorted_tuples(page)] == all_rows


def test_deep_pagination_avoids_single_partition(offers, stored_plans, as_on_a_cluster):
    with stored_plans() as plans:
        assert (
            search_page(offers, StayFilter(), "price", offers.count() - 1).count() == 1
        )
    assert plans and not [
        plan for plan in plans if re.search("TakeOrdered|SinglePartition", plan)
    ]


def test_batch_search_matches_sql_without_broadcasts_at_any_offset(
    builder, offers, odd_dir, as_on_a_cluster, configure
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 5})
    result_df = process_search_requests(offers, builder.inputs.read("search_requests"))
    assert_same_rows(result_df, SqlOracle(odd_dir).relation("search_batch"))


def test_out_of_range_offsets_rank_no_rows(builder, offers, monkeypatch):
    ranked_counts = []

    def spy_first_rows(df, *args):
        ranked_counts.append(df.count())
        return first_rows(df, *args)

    monkeypatch.setattr("staylake.plans.search_requests.first_rows", spy_first_rows)
    requests_df = builder.inputs.read("search_requests").withColumn(
        "page_offset", F.lit(1_000_000)
    )
    assert process_search_requests(offers, requests_df).isEmpty() and ranked_counts == [
        0,
        0,
        0,
    ]


def test_search_prunes_matching_groups_before_ranking(spark, monkeypatch):
    ranked_counts = []

    def spy_first_rows(df, *args):
        ranked_counts.append(df.count())
        return first_rows(df, *args)

    monkeypatch.setattr("staylake.plans.search_requests.first_rows", spy_first_rows)
    shared_exprs = [
        f"'same' {name}" for name in ("city_name", "season", "room_type", "price_range")
    ]
    limit_exprs = ["2 accommodates", "1 minimum_nights", "99 maximum_nights"]
    metric_exprs = ["double(id % 3) price_float", "5D review_scores_rating"]
    offers_df = spark.range(3000).selectExpr(
        "*", "string(id) neighbourhood", *shared_exprs, *limit_exprs, *metric_exprs
    )
    stay_exprs = ["'All' neighbourhood", "2 guests", "int(id) nights"]
    page_exprs = ["'price' sort_by", "5 page_offset", "5 page_size"]
    requests_df = spark.range(1, 21).selectExpr(
        "id request_id", *shared_exprs, *stay_exprs, *page_exprs
    )

    actual_rows = collect_sorted_tuples(
        process_search_requests(offers_df, requests_df), "request_id", "position", "id"
    )
    assert actual_rows == [
        (n, rank, 3000 - 3 * rank) for n in range(1, 21) for rank in range(6, 11)
    ]
    assert max(ranked_counts) < 20 * 3000 / 10
