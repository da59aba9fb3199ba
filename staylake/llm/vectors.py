"""Matrix utilities for embedding columns: validation, quantisation and inner product ranking."""

from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.numeric import DEFAULT_SEED

Rows = TypeVar("Rows", pa.Table, pa.RecordBatch)

_ROWS_PER_BATCH = 4096


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding each row to ``dimensions``."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(1) / 2
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(1) for batch in batches]
    )


def k_means(points: np.ndarray, k: int, iterations: int = 15) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm, initialised from random distinct points."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(DEFAULT_SEED).permutation(
        np.unique(points, axis=0)
    )[:k]
    for _ in range(iterations):
        labels = nearest_centroid(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(sizes > 0, sums / sizes.clip(1), centroids)
    return centroids


def top_k_inner_products(
    products: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    entries: np.ndarray,
    entry_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and exact score of each query's top ``k`` matches with other ids.

    ``products`` holds ``-inf`` for pairs that were not compared and is modified in place. Rounding
    error in a matrix multiplication varies by position, so it is only used to select candidates.
    Their scores are recomputed in dimension order so that identical vectors score identically.
    """
    products[query_ids[:, None] == entry_ids] = -np.inf
    is_candidate = products > -np.inf
    if len(entries) > k:
        kth_score = np.partition(products, -k, axis=1)[:, -k]
        tolerance = 1e-12 * np.abs(queries).sum(1) * np.abs(entries).max()
        is_candidate &= products >= (kth_score - tolerance)[:, None]

    rows, columns = np.nonzero(is_candidate)
    scores = np.zeros(len(rows))
    for query_coords, entry_coords in zip(queries.T, entries.T):
        scores += query_coords[rows] * entry_coords[columns]
    order = np.lexsort((entry_ids[columns], -scores, rows))
    top_k = order[_index_within_run(rows[order]) < k]
    return rows[top_k], columns[top_k], scores[top_k]


def drop_excess_duplicates(entries: Rows, dimensions: int, k: int) -> Rows:
    """Deduplicate rows and drop copies of a vector that cannot appear in any top-``k`` result.

    Keeps the ``k + 1`` smallest ids per vector, since one of them may be the query itself.
    """
    ids = entries["vec_id"].to_numpy()
    matrix = as_matrix(entries["embedding"], dimensions)
    row_bytes = matrix.view(f"V{matrix.itemsize * dimensions}").ravel()
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    is_first = np.ones(len(ids), bool)
    is_first[1:] = (np.diff(group_ids[order]) != 0) | (np.diff(ids[order]) != 0)
    unique_indices = order[is_first]
    return entries.take(
        unique_indices[_index_within_run(group_ids[unique_indices]) <= k]
    )


def _index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
