"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

The MinHash collision probability equals the Jaccard similarity of two sets, which is tiny for a
short item in a long document even if the item is fully contained. Items are therefore partitioned
by size, and for each partition a document is sketched in overlapping windows of twice that size.
Within a partition, containment implies a minimum Jaccard similarity with some window, which
determines the number of hash functions needed. An item that collides with a window on any hash
function is a candidate, and is verified against all shingles of the document. The search does not
shuffle documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from staylake.functions.numeric import DEFAULT_SEED
from staylake.llm.batches import to_valid_utf8, map_texts, text_chunks
from staylake.llm.hashing import HashIndex, random_hashes
from staylake.llm.rows import with_doc_key, filter_by_doc_keys
from staylake.llm.samples import estimate_row_bytes
from staylake.llm.words import Tokens, expand_ranges
from staylake.operators.lookups import prepare_lookup
from staylake.schemas import LONG, build_schema
from staylake.scratch import materialize

_MATCHES_TYPE = ArrayType(
    build_schema(item=LONG, shared_shingles=LONG, item_shingles=LONG)
)
_MIN_SIZE_CLASS = 4
_MINIMA_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    A document is contaminated if it contains at least ``threshold`` of an item's distinct shingles.
    ``miss_rate`` bounds the false negative rate for items that appear contiguously. The benchmark
    is sent to tasks in blocks of about ``block_bytes`` of text, with one document scan per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 8 << 20

    def hash_functions(self, min_item_size: int, window_size: int) -> int:
        min_shared = math.ceil(self.threshold * min_item_size - 1e-9)
        min_jaccard = min_shared / (window_size + min_item_size - min_shared)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-min_jaccard))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per pair of a document and a benchmark item that it contains.

    ``docs`` needs ``doc_id`` and ``text``, and ``benchmark`` needs ``item_id`` and ``text``. Other
    columns are ignored regardless of their names. ``containment`` is ``shared_shingles`` divided by
    ``item_shingles``, both counted by 64-bit hash, and ``threshold`` is inclusive.

    Matching ignores case and punctuation, and long texts are not truncated. An item shorter than
    one shingle matches only a document of exactly those words. Null or empty texts never match.
    Items with identical text are searched once and all reported. Null ids and duplicate rows are
    preserved. The result is empty if either input is empty.
    """
    items = _Benchmark(benchmark, settings)
    matches = items.search(docs).join(
        prepare_lookup(items.rows.select("item", "item_id")), "item"
    )
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return matches.select(
        "doc_id", "item_id", containment, "shared_shingles", "item_shingles"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` whose text contains no benchmark item, with all their columns.

    A single-block benchmark is applied as a plain filter. With multiple blocks, the matches are
    unioned and removed with an anti join.
    """
    items = _Benchmark(benchmark, settings)
    if items.blocks == 1:
        return docs.filter(F.size(items.matches(0, docs["text"])) == 0)
    matches = items.search(with_doc_key(docs))
    return filter_by_doc_keys(
        docs, prepare_lookup(matches.select("doc_id").distinct()), "left_anti"
    )


class _Benchmark:
    """Benchmark items keyed by text hash and split into ``blocks`` that each fit in task memory."""

    def __init__(self, benchmark: DataFrame, settings: ContainmentConfig):
        rows = benchmark.select("item_id", to_valid_utf8("text").alias("text")).dropna(
            subset=["text"]
        )
        self.rows = rows.withColumn("item", F.xxhash64("text"))
        self._texts = materialize(self.rows.select("item", "text").distinct())
        self._settings = settings
        total_bytes = self._texts.agg(F.sum(estimate_row_bytes())).first()[0] or 1
        self.blocks = math.ceil(total_bytes / settings.block_bytes)

    def matches(self, block: int, text: Column) -> Column:
        """Return an array column of the items in ``block`` that ``text`` contains."""
        items = self._texts.filter(
            F.pmod("item", F.lit(self.blocks)) == block
        ).toArrow()
        return map_texts(_ItemIndex(items, self._settings).matches, _MATCHES_TYPE, text)

    def search(self, docs: DataFrame) -> DataFrame:
        """Return one row per match, with its ``doc_id``, across all blocks."""
        matches = (
            F.inline(self.matches(block, docs["text"])) for block in range(self.blocks)
        )
        return reduce(
            DataFrame.union,
            (materialize(docs.select("doc_id", col)) for col in matches),
        )


class _LshPartition:
    """Inverted index from MinHash signature values to the items of one size class."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray):
        self.hash_functions = len(signatures)
        self._values = HashIndex(signatures.ravel())
        hash_ids = self._values.numbers(signatures.ravel())
        order = np.argsort(hash_ids)
        self._items = np.tile(items, self.hash_functions)[order].astype(np.int32)
        self._bounds = np.searchsorted(
            hash_ids[order], np.arange(len(self._values) + 1)
        )

    def probe(
        self, signatures: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's index and the items that collide with any of its windows.

        Each column of ``signatures`` is one window. Lookups are deduplicated per text, so a phrase
        that repeats in a text and is shared by many items costs the sum of the two counts rather
        than their product.
        """
        positions, hash_ids = self._values.find(signatures.ravel())
        pairs = np.unique(
            text_ids[positions % len(text_ids)] * len(self._values) + hash_ids
        )
        matched_text_ids, hash_ids = np.divmod(pairs, len(self._values))
        starts = np.flatnonzero(np.diff(matched_text_ids, prepend=-1))
        for text_id, text_hash_ids in zip(
            matched_text_ids[starts], np.split(hash_ids, starts[1:])
        ):
            entries, _ = expand_ranges(
                self._bounds[text_hash_ids], self._bounds[text_hash_ids + 1]
            )
            yield text_id, np.unique(self._items[entries])


class _ItemIndex:
    """Shingle sets for one block of items, partitioned by size rounded up to a power of two."""

    def __init__(self, items: pa.Table, settings: ContainmentConfig):
        self._settings = settings
        self._names = items["item"].to_numpy()
        shingle_sets = []
        for chunk in text_chunks(items["text"].combine_chunks()):
            hashes, bounds = Tokens(chunk.to_pylist()).shingles(settings.shingle_words)
            shingle_sets += [
                np.unique(hashes[start:end]) for start, end in pairwise(bounds)
            ]
        self._sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        self._ends = np.cumsum(self._sizes)
        self._shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])

        size_classes = 2 ** np.ceil(np.log2(self._sizes.clip(_MIN_SIZE_CLASS))).astype(
            int
        )
        size_classes[self._sizes == 0] = 0
        self._partitions = {
            size: self._partition(np.flatnonzero(size_classes == size), size)
            for size in np.unique(size_classes[size_classes > 0]).tolist()
        }

    def matches(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Return ``(item, shared_shingles, item_shingles)`` for every item found in each text."""
        hashes, bounds = Tokens(texts).shingles(self._settings.shingle_words)
        results = [[] for _ in texts]
        for text_id, items in self._candidates(hashes, bounds).items():
            shingles, item_indices = self._shingles_of(items)
            is_present = np.isin(
                shingles, hashes[bounds[text_id] : bounds[text_id + 1]]
            )
            shared_counts = np.bincount(item_indices[is_present], minlength=len(items))
            is_match = shared_counts / self._sizes[items] >= self._settings.threshold
            columns = self._names[items], shared_counts, self._sizes[items]
            results[text_id] += zip(*(column[is_match].tolist() for column in columns))
        return results

    def _shingles_of(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions, item_indices = expand_ranges(
            self._ends[items] - self._sizes[items], self._ends[items]
        )
        return self._shingles[positions], item_indices

    def _partition(self, items: np.ndarray, size: int) -> _LshPartition:
        shingles, _ = self._shingles_of(items)
        sizes = self._sizes[items]
        multipliers = _minhash_multipliers(
            self._settings.hash_functions(int(sizes.min()), 2 * size)
        )
        starts = np.cumsum(sizes) - sizes
        minhashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        return _LshPartition(items, np.stack(minhashes))

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return the candidate items per text. Hash functions are batched for long texts."""
        if not self._partitions or not len(hashes):
            return {}
        multipliers = _minhash_multipliers(
            max(p.hash_functions for p in self._partitions.values())
        )
        size_range = min(self._partitions), max(self._partitions)
        batch_size = math.ceil(
            _MINIMA_AT_ONCE / (len(hashes) // size_range[0] + len(bounds))
        )
        candidates = defaultdict(list)
        for start in range(0, len(multipliers), batch_size):
            batch = multipliers[start : start + batch_size]
            for size, signatures, text_ids in _window_signatures(
                hashes, bounds, batch, *size_range
            ):
                if (
                    partition := self._partitions.get(size)
                ) and start < partition.hash_functions:
                    probe_signatures = signatures[: partition.hash_functions - start]
                    for text_id, items in partition.probe(probe_signatures, text_ids):
                        candidates[text_id].append(items)
        return {
            text_id: np.unique(np.concatenate(items))
            for text_id, items in candidates.items()
        }


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a different random permutation of shingle hashes."""
    return random_hashes(count, DEFAULT_SEED) | np.uint64(1)


def _window_signatures(
    hashes: np.ndarray,
    bounds: np.ndarray,
    multipliers: np.ndarray,
    size: int,
    max_size: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (size, window signatures, text indices) per power of two from ``size`` to ``max_size``.

    A window spans two adjacent segments of ``size`` shingles, so any passage of that size fits in
    one window. Every second window becomes a segment of the next size, so shingles are hashed only
    once.
    """
    segment_counts = -(-np.diff(bounds) // size)
    segment_ids, text_ids = expand_ranges(np.zeros_like(segment_counts), segment_counts)
    positions = bounds[text_ids] + segment_ids * size + np.arange(size)[:, None]
    shingles = hashes[np.minimum(positions, bounds[text_ids + 1] - 1)]
    minhashes = np.stack([(shingles * multiplier).min(0) for multiplier in multipliers])
    while size <= max_size:
        next_indices = np.arange(len(text_ids)) + (np.diff(text_ids, append=-1) == 0)
        signatures = np.minimum(minhashes, minhashes.take(next_indices, axis=1))
        yield size, signatures, text_ids
        even = np.flatnonzero(segment_ids % 2 == 0)
        minhashes = signatures.take(even, axis=1)
        text_ids = text_ids[even]
        segment_ids = segment_ids[even] // 2
        size *= 2
