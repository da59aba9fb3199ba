"""Tests for the inverted multi-index, checked against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from staylake.llm import queries
from staylake.llm.neighbours import (
    MultiIndex,
    SearchConfig,
    build_index,
    calibrate_search_depth,
    nearest_neighbours,
    search_index,
)
from staylake.llm.saved import load_model, save_model
from tests.llm.made_up import with_conflicting_columns
from tests.made_up import NAN, table, collect_sorted_tuples


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def recall(result_df, points, k):
    neighbours_by_query = defaultdict(set)
    for query_id, _, neighbour_id, score in collect_sorted_tuples(result_df):
        assert score == pytest.approx(
            points[query_id] @ points[neighbour_id], rel=1e-12, abs=1e-14
        )
        neighbours_by_query[query_id].add(neighbour_id)
    hits = 0
    for query_id, neighbour_ids in neighbours_by_query.items():
        ranking = np.argsort(-(points * points[query_id]).sum(1), kind="stable")
        assert len(neighbour_ids) == k
        hits += len(neighbour_ids.intersection(ranking[ranking != query_id][:k]))
    return hits / k / len(neighbours_by_query)


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    index = MultiIndex(
        rng.normal(size=(5, 2)), rng.normal(size=(7, 2)), np.arange(35) % 3
    )
    query = rng.normal(size=4)
    dot_products = np.add.outer(
        index.first @ query[:2], index.second @ query[2:]
    ).ravel()
    expected = [cell for cell in np.argsort(-dot_products) if index.sizes[cell]]

    assert index.traverse(query, 1000) == expected
    assert index.traverse(query, index.sizes[expected[:3]].sum()) == expected[:3]
    cumulative_sizes = index.entries_before(query) + index.sizes
    assert (cumulative_sizes[expected] == np.cumsum(index.sizes[expected])).all()


def test_calibrated_search_depth_is_small_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[np.arange(6000) % 40] + rng.normal(
        0, 0.1, (6000, 16)
    )
    vectors = table(
        spark, "vec_id long, embedding array<double>", enumerate(points.tolist())
    )
    index, entries = build_index(vectors)

    assert index.sizes.sum() == 6000
    assert calibrate_search_depth(index, entries, vectors, SearchConfig()) < 1200


def test_recall_with_varying_norms_skew_and_many_tasks(spark, as_on_a_cluster):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 15)) * rng.lognormal(0, 0.5, (3000, 1))
    points[::3] = 3 * points[0]
    vectors = create_embeddings_df(spark, enumerate(points.tolist()))
    config = SearchConfig(
        neighbours=10, sample_rows=1000, shard_bytes=300 * 128, block_bytes=60 * 128
    )

    result_df = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), config)
    assert recall(result_df, points, 10) >= 0.9


def test_handles_edge_case_vectors_ties_and_empty_tables(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [float("-inf"), 1.0]]
    valid = [
        (0, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [5.0]),
        (2, [5.0]),
        (1, [-1.0, 0.0, 9.0]),
    ]
    vectors = create_embeddings_df(
        spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)]
    )

    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 2, 5.0),
        (0, 2, 3, 5.0),
        (0, 3, 1, -1.0),
    ]
    empty = vectors.limit(0)
    single = vectors.filter("vec_id = 0")
    for candidate_df, query_df in [
        (empty, vectors),
        (vectors, empty),
        (single, single),
    ]:
        assert nearest_neighbours(candidate_df, query_df).isEmpty()


def test_saved_index_supports_queries_of_any_dimension(spark, tmp_path):
    index, entries = build_index(
        create_embeddings_df(spark, [(1, [1.0, 0.0]), (2, [0.0, 2.0])])
    )
    save_model(spark, index, str(tmp_path))
    query_df = create_embeddings_df(spark, [(7, [3.0]), (8, [1.0, 1.0, 9.0])])

    result_df = search_index(
        load_model(spark, MultiIndex, str(tmp_path)), entries, query_df
    )
    assert collect_sorted_tuples(result_df) == [
        (7, 1, 1, 3.0),
        (7, 2, 2, 0.0),
        (8, 1, 2, 2.0),
        (8, 2, 1, 1.0),
    ]


def test_recall_on_sample_data(spark, sample_dir, sample_rows):
    rows = sorted(sample_rows("embeddings"), key=lambda row: row["vec_id"])
    result_df = queries.embedding_neighbours(spark, sample_dir)

    assert result_df.count() == len(rows)
    assert recall(result_df, np.array([row["embedding"] for row in rows]), 20) >= 0.9
