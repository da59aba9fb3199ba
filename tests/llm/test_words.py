"""Test the vectorized tokenizer, hash lookups and bounded sampling."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylake.llm.batches import text_chunks
from staylake.llm.hashing import HashIndex, random_hashes
from staylake.llm.samples import bounded_sample
from staylake.llm.words import Tokens, words_and_symbols

TEXTS = st.lists(st.text("abAÉé1 \n.,😀", max_size=30), max_size=5)


def first_occurrence_indices(values):
    """Map each value to the index of its first occurrence."""
    first_indices = {}
    return [first_indices.setdefault(value, i) for i, value in enumerate(values)]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_match_reference_regex(texts):
    tokens = Tokens(texts)
    matches = [match for text in texts for match in re.finditer(r"\w+", text.lower())]

    assert [tokens.span(i, i) for i in range(len(tokens))] == [
        m.span() for m in matches
    ]
    assert first_occurrence_indices(tokens.hashes()) == first_occurrence_indices(
        m[0] for m in matches
    )
    assert first_occurrence_indices(
        tokens.prefix_hashes(2)
    ) == first_occurrence_indices(m[0][:2] for m in matches)
    assert first_occurrence_indices(
        tokens.suffix_hashes(2)
    ) == first_occurrence_indices(m[0][-2:] for m in matches)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    hashes, offsets = Tokens(texts).shingles(3)
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    expected = [
        [tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))] for w in words
    ]

    assert [end - start for start, end in pairwise(offsets)] == list(map(len, expected))
    assert first_occurrence_indices(hashes) == first_occurrence_indices(
        shingle for shingles in expected for shingle in shingles
    )


def test_symbols_can_be_tokens():
    tokens = Tokens(["Wow!! a|b"], words_and_symbols)
    assert [tokens.span(i, i) for i in range(5)] == [
        (0, 3),
        (3, 5),
        (6, 7),
        (7, 8),
        (8, 9),
    ]


def test_chunking_does_not_split_or_drop_texts():
    texts = ["a" * 7, None, "b" * 50, "c", "", "d" * 9]
    chunks = [chunk.to_pylist() for chunk in text_chunks(pa.array(texts), 10)]

    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]


def test_hash_index_matches_only_indexed_hashes():
    hashes = random_hashes(100_000, 1)
    index = HashIndex(hashes[:5000])
    match_positions, key_indices = index.find(hashes)

    assert match_positions.tolist() == list(range(5000))
    assert (index.keys[key_indices] == hashes[:5000]).all()
    assert not HashIndex(np.empty(0)).numbers(hashes).any()


def test_bounded_sample_respects_budget_with_skewed_key(spark):
    id_col = F.col("id")
    skewed_df = spark.range(30_000).select(
        F.when(id_col % 3 == 0, 7).otherwise(id_col).alias("key")
    )

    def sample_keys(df, budget):
        return sorted(
            bounded_sample(df, "key", F.lit(2), budget).toArrow()["key"].to_pylist()
        )

    assert 900 < len(sample_keys(skewed_df, 2000)) <= 1000
    assert sample_keys(skewed_df, 2000) == sample_keys(skewed_df.repartition(5), 2000)
    assert len(sample_keys(skewed_df, 60_000)) == 30_000
