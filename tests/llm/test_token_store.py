"""Round-trip tests for the token store, using the tokenizer's output as the reference."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylake.llm import queries
from staylake.llm.token_ids import Encoder
from staylake.llm.token_store import (
    TokenStoreConfig,
    read_document,
    read_token_store,
    write_token_store,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose
from tests.made_up import collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \x01\t\n\x0b\x0c\r\x1c\x85 'sSΣİé.,1😀",
    "cat",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(spark, tokenizer_file, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(spark, tokenizer_file(name), end_id=70_000, remembered_words=50)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        reference_encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert actual == [[*encoding.ids, 70_000] for encoding in reference_encodings]

    assert_matches_tokenizer()


def test_sample_documents_are_stored_in_id_order(
    spark, sample_dir, sample_rows, plain_ids, as_on_a_cluster
):
    docs = sorted(
        (row["doc_id"], plain_ids(row["text"])) for row in sample_rows("documents")
    )
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)

    assert collect_sorted_tuples(queries.stored_tokens(spark, sample_dir)) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]


def test_edge_case_rows_round_trip_through_small_shards(
    spark, tmp_path, tokenizer_file, plain_ids
):
    long_text = prose(random.Random(1), 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**62), long_text),
        (9, "a b"),
        (9, "a b"),
        (9, "c"),
    ]
    docs_df = documents(spark, [*rows, (None, "no id")])
    store_dir = str(tmp_path)
    write_token_store(
        docs_df,
        store_dir,
        tokenizer_file(queries.TOKENIZER),
        1,
        TokenStoreConfig(shard_bytes=150),
    )

    stored_rows = read_token_store(spark, store_dir).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert len(list(tmp_path.glob("*.tokens"))) > 2
    assert sorted(actual) == sorted((doc_id, plain_ids(text)) for doc_id, text in rows)
    assert [row.doc_id for row in stored_rows] == sorted(doc_id for doc_id, _ in rows)
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]
    assert read_document(spark, store_dir, 4).tolist() == plain_ids(EDGE_CASE_TEXTS[4])
    with pytest.raises(KeyError):
        read_document(spark, store_dir, 7)


def test_zstd_dictionary_shrinks_short_documents_and_is_validated(
    spark, tmp_path, tokenizer_file, plain_ids
):
    rng = random.Random(2)
    sentences = [prose(rng, 12) for _ in range(100)]
    texts = [" ".join(rng.sample(sentences, 3)) for _ in range(2000)]
    docs_df = documents(spark, enumerate(texts))
    write_token_store(docs_df, str(tmp_path), tokenizer_file(queries.TOKENIZER), 1)

    size_without_dictionary = sum(
        len(zstandard.compress(np.array(plain_ids(text), "<u2"))) for text in texts
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.tokens"))
        < size_without_dictionary / 2
    )
    (dictionary_path,) = tmp_path.glob("*.zstd")
    dictionary_path.write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="does not belong"):
        read_document(spark, str(tmp_path), 1)


def test_empty_input_produces_empty_store(spark):
    assert queries.store_tokens(documents(spark, [])).isEmpty()
