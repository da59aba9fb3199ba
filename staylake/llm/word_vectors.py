"""Learn word vectors by random indexing and pool them into document vectors.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its
neighbours' index vectors across the corpus, so words in similar contexts get similar vectors. Words
are hashed into a fixed number of slots, which bounds the table size for any vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.numeric import DEFAULT_SEED
from staylake.llm.batches import to_valid_utf8, text_chunks
from staylake.llm.hashing import random_hashes
from staylake.llm.words import Tokens, words_and_symbols

# Pooling compares each word's vector with the preceding vectors at these offsets.
_LAGS = (1, 2)
# Smoothing pseudo-count: shrinks the means of short texts towards zero.
_NEUTRAL_WORDS = 4
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Settings for ``slots`` index vectors of size ``dimensions``, each with ``seeds`` +/-1 entries."""

    slots: int = 1 << 15
    dimensions: int = 64
    seeds: int = 4

    def slots_of(self, tokens: Tokens) -> np.ndarray:
        return (tokens.hashes() % np.uint64(self.slots)).astype(np.intp)

    def index_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index vector entries' dimensions and signs, both shaped ``(seeds, slots)``."""
        hashes = random_hashes(self.seeds * self.slots, DEFAULT_SEED).reshape(
            self.seeds, -1
        )
        signs = np.where(hashes >> np.uint64(63), 1, -1)
        return (hashes % np.uint64(self.dimensions)).astype(np.intp), signs


@dataclass(frozen=True)
class WordVectors:
    """An embedding ``table`` with one row per hash slot."""

    indexing: RandomIndexingConfig
    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return self.indexing.dimensions + 1 + len(_LAGS)

    def pool(self, texts: list[str]) -> np.ndarray:
        """Return each text's mean word vector, its norm, and the mean cosine similarity per lag.

        The mean captures which words occur; the other features measure repetition. A text without
        tokens produces a zero vector.
        """
        tokens = Tokens(texts, words_and_symbols)
        slots = self.indexing.slots_of(tokens)
        sums = np.zeros((len(texts), self.indexing.dimensions))
        cosines = np.zeros((len(texts), len(_LAGS)))
        for text_idx, (start, end) in enumerate(pairwise(tokens.bounds.tolist())):
            for offset in range(start, end, _WORDS_PER_BATCH):
                overlap = min(offset - start, max(_LAGS))
                vectors = self.table.take(
                    slots[offset - overlap : min(offset + _WORDS_PER_BATCH, end)], 0
                )
                sums[text_idx] += np.einsum("ij->j", vectors[overlap:])
                for lag_idx, lag in enumerate(_LAGS):
                    window = vectors[max(overlap - lag, 0) :]
                    cosines[text_idx, lag_idx] += np.einsum(
                        "ij,ij", window[lag:], window[:-lag]
                    )
        pooled = np.column_stack([sums, np.linalg.norm(sums, axis=1), cosines])
        return pooled / (tokens.counts[:, None] + _NEUTRAL_WORDS)


def learn_word_vectors(
    docs: DataFrame, config: RandomIndexingConfig = RandomIndexingConfig()
) -> WordVectors:
    """Learn word vectors from each word's immediate neighbours in the ``text`` column.

    Contexts are pre-aggregated per partition and then summed by slot, so frequent words do not
    cause skew. The sums are integers, which makes them exactly reproducible.
    """
    sum_cols = [
        "neighbours",
        *(f"context_{index}" for index in range(config.dimensions)),
    ]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk.to_pylist()
            for batch in batches
            for chunk in text_chunks(batch["text"])
        )
        neighbour_counts, contexts = _sum_contexts(chunks, config)
        used_slots = np.flatnonzero(neighbour_counts)
        yield pa.record_batch(
            [used_slots, neighbour_counts[used_slots], *contexts[used_slots].T],
            ["slot", *sum_cols],
        )

    schema = ", ".join(f"{name} long" for name in ("slot", *sum_cols))
    partial_sums = docs.select(to_valid_utf8("text").alias("text")).mapInArrow(
        sum_contexts, schema
    )
    slot_totals = partial_sums.groupBy("slot").sum(*sum_cols).toArrow()
    slots, *columns = (column.to_numpy() for column in slot_totals.columns)
    sums = np.zeros((config.slots, len(sum_cols)))
    sums[slots] = np.column_stack(columns)
    return WordVectors(config, _normalise(sums[:, :1], sums[:, 1:], config))


def _sum_contexts(
    chunks: Iterator[list[str]], config: RandomIndexingConfig
) -> tuple[np.ndarray, np.ndarray]:
    dimensions, signs = config.index_entries()
    neighbour_counts = np.zeros(config.slots, np.int64)
    contexts = np.zeros(config.slots * config.dimensions, np.int64)
    for texts in chunks:
        tokens = Tokens(texts, words_and_symbols)
        slots = config.slots_of(tokens)
        right_idx = np.flatnonzero(tokens.follows)
        left = slots[right_idx - 1]
        right = slots[right_idx]
        targets = np.concatenate([left, right])
        neighbours = np.concatenate([right, left])
        neighbour_counts += np.bincount(targets, minlength=config.slots)
        for dimension, sign in zip(dimensions, signs):
            np.add.at(
                contexts,
                targets * config.dimensions + dimension[neighbours],
                sign[neighbours],
            )
    return neighbour_counts, contexts.reshape(config.slots, -1)


def _normalise(
    neighbour_counts: np.ndarray, contexts: np.ndarray, config: RandomIndexingConfig
) -> np.ndarray:
    """Combine each word's context and index vectors, equally weighted, into a unit vector.

    Contexts are mean-centred first so that the most frequent words do not dominate. The index
    vector distinguishes words that have identical contexts.
    """

    def l2_normalise(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)

    mean_context = contexts.sum(0) / max(neighbour_counts.sum(), 1)
    index_vectors = np.zeros_like(contexts)
    dimensions, signs = config.index_entries()
    np.add.at(index_vectors, (np.arange(config.slots), dimensions), signs)
    return l2_normalise(
        l2_normalise(contexts - neighbour_counts * mean_context)
        + l2_normalise(index_vectors)
    ).astype(np.float32)
