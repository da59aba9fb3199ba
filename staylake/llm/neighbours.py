"""Approximate maximum inner product search (MIPS) using an inverted multi-index.

The two halves of each vector are quantised separately, so two small codebooks partition the space
into many cells, one per pair of centroids. A query uses a heap to probe cells in order of the summed
distance of its halves until it has enough candidates, which are then reranked using the original
vectors. Distance is defined as the negative inner product.

The required search depth depends on the data, so it is calibrated: a sample of queries is run by
brute force, and the depth is chosen to reach the target recall against that ground truth.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylake.llm.samples import bounded_sample
from staylake.llm.vectors import (
    as_matrix,
    top_k_inner_products,
    k_means,
    nearest_centroid,
    filter_valid_vectors,
    drop_excess_duplicates,
)
from staylake.llm.words import expand_ranges
from staylake.operators.layout import repartition_before_explode
from staylake.operators.lookups import prepare_lookup
from staylake.schemas import LONG, extend_schema
from staylake.scratch import materialize

logger = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_PRODUCTS_PER_BATCH = 1 << 22
_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class SearchConfig:
    """Settings for returning ``neighbours`` results per query at a target ``recall``.

    Codebooks are fitted on up to ``sample_rows`` vectors and have up to ``max_centroids`` each.
    Search depth is calibrated on up to ``measured_queries`` queries. Each task holds at most about
    ``shard_bytes`` of entries and ``block_bytes`` of queries, assuming double precision.
    """

    neighbours: int = 20
    recall: float = 0.96
    sample_rows: int = 32_768
    max_centroids: int = 1024
    measured_queries: int = 256
    shard_bytes: int = 32 << 20
    block_bytes: int = 32 << 20


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the entry count per cell. Cells are numbered in row-major order."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.hsplit(vectors, 2)
        rows = nearest_centroid(left, self.first)
        columns = nearest_centroid(right, self.second)
        return rows * len(self.second) + columns

    def traverse(self, query: np.ndarray, depth: int) -> list[int]:
        """Return non-empty cells, nearest first, until they cover ``depth`` entries."""
        rows, columns, row_dists, column_dists = (
            array.tolist() for array in self._ranked_centroids(query)
        )
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        cells = []
        while heap and depth > 0:
            _, row, column = heapq.heappop(heap)
            cell = rows[row] * len(columns) + columns[column]
            if size := self.sizes.item(cell):
                cells.append(cell)
                depth -= size
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
        return cells

    def entries_before(self, query: np.ndarray) -> np.ndarray:
        """Return the number of entries that precede each cell in ``traverse`` order."""
        rows, columns, row_dists, column_dists = self._ranked_centroids(query)
        order = np.argsort(
            np.add.outer(row_dists, column_dists), axis=None, kind="stable"
        )
        cells = np.add.outer(rows * len(columns), columns).ravel()[order]
        offsets = np.empty_like(self.sizes)
        offsets[cells] = np.cumsum(self.sizes[cells]) - self.sizes[cells]
        return offsets

    def _ranked_centroids(self, query: np.ndarray) -> list[np.ndarray]:
        """Return each half's centroid indices, nearest first, followed by their distances."""
        left, right = np.split(query, 2)
        distances = -(self.first @ left), -(self.second @ right)
        return [
            *(np.argsort(half, kind="stable") for half in distances),
            *map(np.sort, distances),
        ]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored regardless of name.
    ``score`` is the double-precision inner product, with ties broken by the smaller id.
    Self-matches, null ids and vectors that are null, zero or contain non-finite values are excluded.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated, keeping the highest
    score. The result is empty if there are no queries or candidates.
    """
    return search_index(*build_index(vectors, config), queries, config)


def search_index(
    index: MultiIndex,
    entries: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Run the ``nearest_neighbours`` search against a reusable index from ``build_index``."""
    # Components beyond the index dimensions do not contribute to any inner product.
    truncated = F.slice("embedding", 1, index.dimensions)
    queries = materialize(
        filter_valid_vectors(queries).withColumn("embedding", truncated)
    )
    if not index.sizes.any() or queries.isEmpty():
        return _deduplicate_and_rank(
            entries.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), config
        )
    depth = calibrate_search_depth(index, entries, queries, config)
    logger.info("Each query reranks %d of %d entries", depth, index.sizes.sum())
    return _deduplicate_and_rank(
        _rerank(index, entries, queries, depth, config), config
    )


def build_index(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> tuple[MultiIndex, DataFrame]:
    """Return an index and its entries: the valid vectors, materialized with their ``cell``.

    To reuse them across sessions, write the entries as a table and use ``saved.save_model``.
    """
    vectors = filter_valid_vectors(vectors)
    num_rows, max_length = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimensions = 2 * math.ceil((max_length or 1) / 2)
    sample = bounded_sample(vectors, "vec_id", F.lit(1), config.sample_rows).toArrow()
    points = as_matrix(sample.sort_by("vec_id")["embedding"], dimensions)
    num_centroids = min(config.max_centroids, max(2, round(2 * num_rows**0.25)))
    codebooks = [k_means(half, num_centroids) for half in np.hsplit(points, 2)]
    sizes = np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
    index = MultiIndex(*codebooks, sizes)

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(index.cells_of(as_matrix(embeddings, dimensions)))

    entries = materialize(vectors.withColumn("cell", assign_cell("embedding")))
    cells, counts = entries.groupBy("cell").count().toArrow().columns
    sizes[cells.to_numpy()] = counts.to_numpy()
    return index, entries


def calibrate_search_depth(
    index: MultiIndex, entries: DataFrame, queries: DataFrame, config: SearchConfig
) -> int:
    """Return how many entries sampled queries must scan to reach ``recall`` against brute force."""
    sample = bounded_sample(
        queries, "vec_id", F.lit(1), config.measured_queries
    ).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = as_matrix(sample["embedding"], index.dimensions)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = drop_excess_duplicates(batch, index.dimensions, config.neighbours)
            entry_ids = batch["vec_id"].to_numpy()
            entry_vectors = as_matrix(batch["embedding"], index.dimensions)
            query_idx, entry_idx, scores = top_k_inner_products(
                query_vectors @ entry_vectors.T,
                query_vectors,
                query_ids,
                entry_vectors,
                entry_ids,
                config.neighbours,
            )
            columns = [
                query_idx,
                entry_ids[entry_idx],
                scores,
                batch["cell"].take(entry_idx),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])

    candidates = entries.mapInArrow(
        brute_force_search, f"{_CANDIDATE_SCHEMA}, cell long"
    )
    ground_truth = (
        _top_k_per_query(candidates, config)
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
        .collect()
    )
    required_depths = [
        index.entries_before(query_vectors[query_idx])[cells] + 1
        for query_idx, cells in ground_truth
    ]
    # Add one observation at the maximum depth so the estimate is conservative for small samples.
    depth = np.quantile(
        np.hstack([*required_depths, index.sizes.sum()]), config.recall, method="higher"
    )
    return max(int(depth), config.neighbours + 1)


def _rerank(
    index: MultiIndex,
    entries: DataFrame,
    queries: DataFrame,
    depth: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's top candidates from every shard containing a cell it probes.

    Cells are concatenated and split into shards, so a skewed cell spans multiple tasks. Each query
    is shuffled only to the shards of its probed cells and scored only against those cells' entries.
    A shard probed by many queries is replicated for each query block.
    """
    num_entries = int(index.sizes.sum())
    vector_bytes = 8 * index.dimensions
    cell_starts = np.cumsum(index.sizes) - index.sizes
    num_tasks = _TASKS_PER_CORE * entries.sparkSession.sparkContext.defaultParallelism
    shard_rows = math.ceil(
        min(config.shard_bytes / vector_bytes, num_entries / num_tasks)
    )

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        positions = cell_starts[cells] + hashes.to_numpy() % index.sizes[cells]
        return pa.array(positions // shard_rows)

    def search_cogroup(shard: pa.Table, probes: pa.Table) -> pa.Table:
        return _search_shard(shard, probes, index.dimensions, config.neighbours)

    probes = materialize(_build_probes(index, queries, depth, shard_rows))
    num_blocks = F.ceil(F.count("*") * vector_bytes / config.block_bytes).alias(
        "blocks"
    )
    block_counts = prepare_lookup(probes.groupBy("shard").agg(num_blocks))
    row_hash = F.xxhash64("vec_id", "embedding")
    salted_probes = probes.join(block_counts, "shard").withColumn(
        "block", F.pmod(row_hash, "blocks")
    )
    replicated_entries = (
        entries.withColumn("shard", assign_shard("cell", row_hash))
        .join(block_counts, "shard", "left")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    # These rows are few but compute-heavy, so data size must not determine the partition count.
    num_partitions = max(num_tasks, block_counts.agg(F.sum("blocks")).first()[0])
    entry_groups, probe_groups = (
        df.drop("blocks")
        .repartition(num_partitions, "shard", "block")
        .groupBy("shard", "block")
        for df in (replicated_entries, salted_probes)
    )
    return entry_groups.cogroup(probe_groups).applyInArrow(
        search_cogroup, _CANDIDATE_SCHEMA
    )


def _build_probes(
    index: MultiIndex, queries: DataFrame, depth: int, shard_rows: int
) -> DataFrame:
    """Expand each query to one row per probed ``shard``, listing the ``cells`` to scan in it."""
    cell_ends = np.cumsum(index.sizes)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shards = (cell_ends - index.sizes) // shard_rows
        last_shards = (cell_ends - 1) // shard_rows
        for batch in batches:
            for row_idx, query in enumerate(
                as_matrix(batch["embedding"], index.dimensions)
            ):
                cells = np.sort(index.traverse(query, depth))
                shards, cell_idx = expand_ranges(
                    first_shards[cells], last_shards[cells] + 1
                )
                unique_shards, offsets = np.unique(shards, return_index=True)
                cells_by_shard = pa.ListArray.from_arrays(
                    np.append(offsets, len(shards)), cells[cell_idx]
                )
                copies = batch.take(np.full(len(unique_shards), row_idx))
                yield copies.append_column("shard", unique_shards).append_column(
                    "cells", cells_by_shard
                )

    schema = extend_schema(queries.schema, shard=LONG, cells=ArrayType(LONG))
    return repartition_before_explode(queries, "vec_id").mapInArrow(
        generate_probes, schema
    )


def _search_shard(
    shard: pa.Table, probes: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top ``k`` entries in each probe's cells, batching probes by their first cell."""
    shard = drop_excess_duplicates(shard, dimensions, k).sort_by("cell")
    entry_ids = shard["vec_id"].to_numpy()
    cells = shard["cell"].to_numpy()
    entry_vectors = as_matrix(shard["embedding"], dimensions)
    probes = probes.take(
        pc.sort_indices(pc.list_element(probes["cells"], 0))
    ).combine_chunks()

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for batch in probes.to_batches(1 + _PRODUCTS_PER_BATCH // (1 + len(entry_ids))):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = as_matrix(batch["embedding"], dimensions)
        probed_cells = batch["cells"].flatten().to_numpy()
        probe_rows = np.repeat(
            np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
        )
        order = np.argsort(probed_cells)
        unique_cells, offsets = np.unique(probed_cells[order], return_index=True)
        candidate_rows, cell_idx = expand_ranges(
            *np.searchsorted(cells, [unique_cells, unique_cells + 1])
        )
        bounds = np.searchsorted(cell_idx, np.arange(len(unique_cells) + 1))

        candidates = entry_vectors[candidate_rows]
        products = np.full((len(batch), len(candidate_rows)), -np.inf)
        for (start, end), query_rows in zip(
            pairwise(bounds), np.split(probe_rows[order], offsets[1:])
        ):
            products[query_rows, start:end] = (
                query_vectors[query_rows] @ candidates[start:end].T
            )
        query_idx, candidate_idx, scores = top_k_inner_products(
            products, query_vectors, query_ids, candidates, entry_ids[candidate_rows], k
        )
        results.append(
            (query_ids[query_idx], entry_ids[candidate_rows[candidate_idx]], scores)
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _top_k_per_query(candidates: DataFrame, config: SearchConfig) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= config.neighbours)


def _deduplicate_and_rank(candidates: DataFrame, config: SearchConfig) -> DataFrame:
    by_query = candidates.repartition("query_id")
    deduplicated = by_query.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _top_k_per_query(deduplicated, config).select(
        "query_id", "rank", "vec_id", "score"
    )
