"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

By the triangle inequality, if two fingerprints are within Hamming distance ``k``, their distances
to any third fingerprint differ by at most ``k``. We therefore precompute each fingerprint's
distances to a set of reference fingerprints (pivots), prune pairs whose distances to any pivot
differ by more than ``k``, and verify the few remaining candidates.

Pivot distances cluster around 32, which makes them poor partition keys. The corpus is partitioned
by bit blocks instead: when split into ``k + 1`` blocks, two near-duplicate fingerprints match on at
least one, so both are assigned to the table for that block's value.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.numeric import DEFAULT_SEED
from staylake.llm.batches import map_texts
from staylake.llm.components import component_roots
from staylake.llm.hashing import random_hashes
from staylake.llm.rows import with_doc_key, filter_by_doc_keys
from staylake.operators.lookups import prepare_lookup, broadcast_if_small
from staylake.schemas import LONG
from staylake.scratch import materialize

_SHINGLE_SEED = 42
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching settings. The last three only affect performance.

    Each search table holds about ``table_rows`` fingerprints. Buckets with more than ``crowd_rows``
    fingerprints are split further on their remaining bits.
    """

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    table_rows: int = 4096
    crowd_rows: int = 32768

    def __post_init__(self):
        if self.crowd_rows < 2**self.max_distance:
            raise ValueError("crowd_rows must be at least 2 ** max_distance")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the strict bitwise majority of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with too few words is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_simhash(content: str) -> int:
        words = content.encode().lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])

    return map_texts(lambda texts: list(map(compute_simhash, texts)), LONG, text)


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Rows are connected if their ``text`` fingerprints are within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search, so all empty texts form one group. Duplicate
    rows are preserved. Rows with a null id are matched normally, but ``component_id`` is null only
    if every id in the group is null. Long texts are not truncated, and tied bits resolve to 0.
    Empty input produces no groups. Other columns are ignored regardless of name.
    """
    fingerprint_col = fingerprint(F.col("text"), config.shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(docs.select("doc_id", fingerprint_col))
    aggregations = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(*aggregations))
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), config))

    # Most groups are singletons, so only compute and join back component ids for the rest.
    linked = roots.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    )
    duplicates = materialize(
        distinct.join(prepare_lookup(linked.distinct()), "fingerprint", "left")
        .filter(F.isnotnull("root") | (F.col("copies") > 1))
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    min_ids = prepare_lookup(
        duplicates.groupBy("root").agg(F.min("first_id").alias("name"))
    )
    id_lookup = prepare_lookup(
        duplicates.join(min_ids, "root").select("fingerprint", "name")
    )
    return fingerprints.join(id_lookup, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("name", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep a single row with the smallest ``doc_id`` from each near-duplicate group.

    Null ids sort last, ties are broken by a hash of the text, and all columns are preserved.
    """
    groups = near_duplicate_groups(with_doc_key(docs), config)
    is_canonical = F.col("doc_id") == F.col("component_id")
    key_counts = groups.groupBy("doc_id", is_canonical.alias("stays")).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )

    unique_docs = filter_by_doc_keys(
        docs, broadcast_if_small(duplicate_keys), "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    copies = filter_by_doc_keys(
        docs, broadcast_if_small(repeated_canonical_keys), "left_semi"
    )
    return unique_docs.union(copies.dropDuplicates(["doc_id", "text"]))


def fingerprint_links(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that connect all near duplicates.

    ``fingerprints`` must hold distinct ``fingerprint`` values. Each search table emits a spanning
    forest, so a dense group produces one edge per member rather than one per matching pair.
    """
    bucketed = _bucket_fingerprints(fingerprints, config)
    num_tables = max(1, math.ceil(bucketed.count() / config.table_rows))

    def find_edges(table: pa.Table) -> pa.Table:
        values = np.unique(table["fingerprint"].to_numpy())
        roots = _search_table(values.view(np.uint64), config)
        linked = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"node": values[linked], "parent": values[roots[linked]]})

    table_id = F.pmod(F.xxhash64("mask", "value"), F.lit(num_tables)).alias("table")
    grouped = bucketed.select(table_id, "fingerprint").groupBy("table")
    return grouped.applyInArrow(find_edges, "node long, parent long")


def _bucket_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Bucket fingerprints by ``mask`` and masked ``value``, with at most ``crowd_rows`` per bucket.

    Every near-duplicate pair shares a bucket. An oversized bucket is split into sub-buckets that
    each fix one more block of its free bits; any near-duplicate pair in it also matches on one of
    those blocks.
    """
    num_blocks = config.max_distance + 1
    bucket_keys = ["mask", "value"]
    # Spark does not constant-fold expressions with lambdas and would recompute these for every row.
    (initial_masks,) = (
        fingerprints.sparkSession.range(1)
        .select(_refine_masks(F.col("id"), num_blocks))
        .first()
    )
    pending = fingerprints.withColumn("masks", F.lit(initial_masks).cast("array<long>"))
    completed = []
    while True:
        bucketed = pending.select(
            "fingerprint", F.explode("masks").alias("mask")
        ).withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        bucket_sizes = bucketed.groupBy(*bucket_keys).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > config.crowd_rows).select(
                *bucket_keys, _refine_masks(F.col("mask"), num_blocks).alias("masks")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, bucketed)
        completed.append(
            bucketed.join(broadcast_if_small(oversized), bucket_keys, "left_anti")
        )
        pending = materialize(bucketed.join(broadcast_if_small(oversized), bucket_keys))


def _refine_masks(mask: Column, num_blocks: int) -> Column:
    """Split the unset bits of ``mask`` into disjoint blocks and return ``mask`` ORed with each."""
    bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    free_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(block: int) -> Column:
        block_bits = F.filter(free_bits, lambda _, index: index % num_blocks == block)
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array(*map(extend_mask, range(num_blocks)))


def _search_table(fingerprints: np.ndarray, config: SimHashConfig) -> np.ndarray:
    """Map each of the sorted ``fingerprints`` to the smallest index in its connected component."""
    pivots = random_hashes(config.pivots, DEFAULT_SEED)
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    pivot_bitsets = [
        _distance_bitsets(column, config.max_distance) for column in distances
    ]

    roots = np.arange(len(fingerprints))
    for start in range(0, len(fingerprints), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        candidates = (
            bitsets[column[rows], start // 8 :]
            for bitsets, column in zip(pivot_bitsets, distances)
        )
        left, right = (
            start + index
            for index in _find_set_bits(reduce(np.bitwise_and, candidates))
        )
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= config.max_distance
        )
        _union_components(roots, left[is_match], right[is_match])
    return roots


def _distance_bitsets(distances: np.ndarray, max_distance: int) -> np.ndarray:
    """For each distance from 0 to 64, build a bitset of the rows within ``max_distance`` of it."""
    possible_distances = np.arange(65, dtype=np.int8)[:, None]
    return np.packbits(np.abs(possible_distances - distances) <= max_distance, axis=1)


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, byte_offsets = np.nonzero(bitsets)
    indices, bit_offsets = np.nonzero(
        np.unpackbits(bitsets[rows, byte_offsets][:, None], axis=1)
    )
    return rows[indices], 8 * byte_offsets[indices] + bit_offsets


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, pointing all members at the smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
