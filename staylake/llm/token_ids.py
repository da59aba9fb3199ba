"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each word."""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staylake.llm.batches import text_chunks

_CHUNK_BYTES = 8 << 20
_ENCODE_BATCH_BYTES = 1 << 15
# Synthetic text that detects whether whitespace or the preceding word affects a word's encoding.
_PROBE_TEXT = " The cat's 12 hats,\tthe  cat (again)\r\n\nand\x0bthe\x0cend. "
# A control character that delimits words so that many can be encoded as a single text.
_SEPARATOR = " \x01 "


class Encoder:
    """A tokenizer wrapper for use in Spark tasks. The tokenizer file is read on the driver.

    If the tokenizer discards whitespace, encoding word by word is equivalent to encoding the full
    text. Each worker then caches the ids of up to ``remembered_words`` words, which does not affect
    the output. Other tokenizers receive the full texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        remembered_words: int = 1 << 20,
    ):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._remembered_words = remembered_words
        self._list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        # Workers reuse broadcast values across tasks, so the word cache persists between them.
        empty_cache = {
            "words": pa.array([], pa.string()),
            "ids": pa.array([], self._list_type),
        }
        self._memory = spark.sparkContext.broadcast(
            SimpleNamespace(tokenizer=tokenizer, **empty_cache)
        )
        text_encoding, *word_encodings = tokenizer.encode_batch(
            [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
        )
        self._by_word = text_encoding.ids == [
            token for encoding in word_encodings for token in encoding.ids
        ]
        self._mark_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids followed by ``end_id``, adding no other special tokens."""
        for chunk in text_chunks(texts.cast(pa.string()), _CHUNK_BYTES):
            ids, ends = (
                self._encode_words(chunk)
                if self._by_word
                else _flatten_ids(self._tokenize(chunk))
            )
            terminated_ids = np.insert(ids, ends, self._end_id).astype(
                self.id_type, copy=False
            )
            yield from np.split(terminated_ids, ends[:-1] + np.arange(1, len(ends)))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cache = self._memory.value
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        # Build the hash table on this chunk's words rather than on the cache to keep it small.
        cache_hits = pc.index_in(cache.words, words.dictionary)
        positions = np.full(len(words.dictionary), -1)
        positions[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(positions < 0)
        positions[cache_misses] = len(cache.words) + np.arange(len(cache_misses))

        new_words = words.dictionary.take(cache_misses)
        ids_by_word = pa.concat_arrays([cache.ids, *self._tokenize_words(new_words)])
        if free_slots := self._remembered_words - len(cache.words):
            cache.words = pa.concat_arrays([cache.words, new_words[:free_slots]])
            cache.ids = ids_by_word[: len(cache.words)]

        ids, word_ends = _flatten_ids(ids_by_word.take(positions).take(words.indices))
        return (
            ids,
            np.concatenate([[0], word_ends])[
                np.cumsum(word_lists.value_lengths().to_numpy())
            ],
        )

    def _tokenize_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Tokenize words as one delimited text, or individually if the separator is ambiguous."""
        for chunk in text_chunks(words, _ENCODE_BATCH_BYTES):
            ids, _ = _flatten_ids(
                self._tokenize(pa.array([_SEPARATOR.join([*chunk.to_pylist(), ""])]))
            )
            separator_positions = np.flatnonzero(np.isin(ids, self._mark_ids))
            if len(self._mark_ids) == 1 and len(separator_positions) == len(chunk):
                offsets = np.append(
                    0, separator_positions - np.arange(len(separator_positions))
                )
                yield pa.ListArray.from_arrays(
                    offsets, np.delete(ids, separator_positions)
                )
            else:
                yield self._tokenize(chunk)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        tokenizer = self._memory.value.tokenizer
        id_chunks = []
        for chunk in text_chunks(texts, _ENCODE_BATCH_BYTES):
            encodings = tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._list_type)
            )
        return pa.chunked_array(id_chunks, self._list_type).combine_chunks()


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and the end offset of each list."""
    return id_lists.flatten().to_numpy(), np.cumsum(id_lists.value_lengths().to_numpy())
