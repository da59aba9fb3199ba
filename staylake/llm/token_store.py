"""Compressed storage for a tokenized corpus, with random access to individual documents.

Short documents compress poorly on their own, so a shared zstandard dictionary is trained on
serialised token id arrays. A store is a folder containing that dictionary (named by its hash), a
manifest, and shards of documents sorted by ascending ``doc_id``. Shard layout (little-endian):

- header: ``TOKZSTD1``, the token id width in bytes (one byte) and the dictionary's SHA-256;
- data: one zstandard frame per document;
- index: each document's id, frame offset, frame size in bytes and token count;
- footer: the document count (eight bytes).
"""

import hashlib
import os
import posixpath
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.llm.batches import to_valid_utf8
from staylake.llm.samples import bounded_sample, estimate_row_bytes
from staylake.llm.shards import (
    prepare_output_folder,
    create_file,
    repartition_files,
    new_shard_name,
    open_file,
    read_manifest,
    write_manifest,
)
from staylake.llm.token_ids import Encoder

_DICTIONARY_FILENAME = "dictionary-{digest}.zstd"
_MAGIC = b"TOKZSTD1"
_HEADER_FORMAT = "<8sB32s"
_FOOTER_BYTES = 8
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("bytes", "<u4"), ("n_tokens", "<u4")]
)
_MANIFEST_SCHEMA = "name string, bytes long, task long, part long, first_id long, last_id long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStoreConfig:
    """Compression and sharding settings for a token store.

    The dictionary is trained on at most ``sample_bytes`` of untruncated texts. A shard is closed
    after the document that takes it past ``shard_bytes``.
    """

    dictionary_bytes: int = 112 << 10
    sample_bytes: int = 8 << 20
    level: int = 3
    shard_bytes: int = 256 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    config: TokenStoreConfig = TokenStoreConfig(),
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write a new store to ``folder``.

    Null and empty texts are stored as just ``end_id``. Rows with a null ``doc_id`` are dropped
    because they cannot be looked up. Rows with duplicate ids are all stored, ordered by text hash.
    Each text is a single frame regardless of length. Empty input produces a store with no shards.
    Other columns are ignored regardless of name.
    """
    folder = prepare_output_folder(docs.sparkSession, folder)
    encoder = Encoder(docs.sparkSession, tokenizer_file, end_id)
    texts = docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    texts = texts.dropna(subset=["doc_id"])
    dictionary = _train_dictionary(texts, encoder, config)
    digest = hashlib.sha256(dictionary).digest()
    with create_file(folder, _DICTIONARY_FILENAME.format(digest=digest.hex())) as file:
        file.write(dictionary)
    header = struct.pack(_HEADER_FORMAT, _MAGIC, encoder.id_type.itemsize, digest)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            config.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        documents = _encode_batches(batches, encoder)
        for part, first_doc in zip(count(), documents):
            name = new_shard_name(".tokens")
            with create_file(folder, name) as file:
                index = _write_shard(
                    file, header, chain([first_doc], documents), compressor, config
                )
                shard = {"name": name, "bytes": file.tell()}
            shard |= {"task": TaskContext.get().partitionId(), "part": part}
            shard |= {
                "first_id": int(index["doc_id"][0]),
                "last_id": int(index["doc_id"][-1]),
            }
            yield pa.RecordBatch.from_pylist(
                [shard | {"n_tokens": int(index["n_tokens"].sum())}]
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(write_shards, _MANIFEST_SCHEMA)
    # An unpartitioned window is safe here: there is one row per shard, not per document.
    running_total = F.sum("n_tokens").over(Window.orderBy("task", "part"))
    manifest = shards.withColumn("start", running_total - F.col("n_tokens")).drop(
        "task", "part"
    )
    write_manifest(manifest, folder)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(row["path"]) as file:
                shard = _ShardReader(file, row["path"])
                lengths = shard.index["n_tokens"].astype(np.int64)
                starts = row["start"] + np.cumsum(lengths) - lengths
                split_points = np.flatnonzero(np.diff(starts // _TOKENS_PER_BATCH)) + 1
                for indices in np.split(np.arange(len(lengths)), split_points):
                    ids = [
                        array.tobytes()
                        for array in shard.documents(indices[0], indices[-1] + 1)
                    ]
                    columns = [
                        shard.index["doc_id"][indices],
                        starts[indices],
                        lengths[indices],
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return repartition_files(read_manifest(spark, folder)).mapInArrow(
        read_shards, schema
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray:
    """Return the token ids of the first document with ``doc_id``, without reading other frames."""
    manifest = read_manifest(spark, folder)
    candidate_shards = manifest.filter(
        F.lit(doc_id).between(manifest.first_id, manifest.last_id)
    )
    for row in candidate_shards.orderBy("start").take(1):
        with open_file(row["path"]) as file:
            shard = _ShardReader(file, row["path"])
            position = np.searchsorted(shard.index["doc_id"], doc_id)
            if shard.index["doc_id"][position] == doc_id:
                return next(shard.documents(position, position + 1))
    raise KeyError(doc_id)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int, np.ndarray]]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in batches:
        yield from zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))


def _train_dictionary(
    texts: DataFrame, encoder: Encoder, config: TokenStoreConfig
) -> bytes:
    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [ids.tobytes() for _, ids in _encode_batches(batches, encoder)]
        yield pa.record_batch({"ids": pa.array(arrays, pa.binary())})

    sample = bounded_sample(texts, "doc_id", estimate_row_bytes(), config.sample_bytes)
    arrays = sample.mapInArrow(serialise, "ids binary").toArrow()["ids"].to_pylist()
    unique_arrays = sorted(set(arrays), key=lambda ids: hashlib.sha256(ids).digest())
    try:
        dictionary = zstandard.train_dictionary(
            config.dictionary_bytes, unique_arrays, k=64, d=6, level=config.level
        )
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw samples as the dictionary.
        return b"".join(unique_arrays)[: config.dictionary_bytes]
    return dictionary.as_bytes()


def _write_shard(
    file: pa.NativeFile,
    header: bytes,
    documents: Iterator[tuple[int, np.ndarray]],
    compressor: zstandard.ZstdCompressor,
    config: TokenStoreConfig,
) -> np.ndarray:
    """Write one shard, consuming ``documents`` only until it is full, and return its index."""
    offset, entries = file.write(header), []
    for doc_id, ids in documents:
        size = file.write(compressor.compress(ids.tobytes()))
        entries.append((doc_id, offset, size, len(ids)))
        offset += size
        if offset + len(entries) * _INDEX_ENTRY_DTYPE.itemsize >= config.shard_bytes:
            break
    index = np.array(entries, _INDEX_ENTRY_DTYPE)
    file.write(index.tobytes() + len(index).to_bytes(_FOOTER_BYTES, "little"))
    return index


class _ShardReader:
    """Reader for an open shard. Requires a dictionary with a matching hash in the same folder."""

    def __init__(self, file: pa.NativeFile, path: str):
        magic, id_bytes, digest = struct.unpack(
            _HEADER_FORMAT, file.read_at(struct.calcsize(_HEADER_FORMAT), 0)
        )
        name = _DICTIONARY_FILENAME.format(digest=digest.hex())
        with open_file(f"{posixpath.dirname(path)}/{name}") as dictionary_file:
            dictionary = dictionary_file.read()
        if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} does not belong to the dictionary beside it")
        index_end = file.size() - _FOOTER_BYTES
        index_bytes = (
            int.from_bytes(file.read_at(_FOOTER_BYTES, index_end), "little")
            * _INDEX_ENTRY_DTYPE.itemsize
        )
        self.index = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), _INDEX_ENTRY_DTYPE
        )
        self._file, self._id_type = file, f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def documents(self, first: int, end: int) -> Iterator[np.ndarray]:
        entries = self.index[first:end]
        base_offset = int(entries["offset"][0])
        frames = memoryview(
            self._file.read_at(int(entries["bytes"].sum()), base_offset)
        )
        for offset, size in zip(
            (entries["offset"] - base_offset).tolist(), entries["bytes"].tolist()
        ):
            serialised = self._decompressor.decompress(frames[offset : offset + size])
            yield np.frombuffer(serialised, self._id_type).astype("<u4")
