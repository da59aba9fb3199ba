"""Read and write WARC archives in which duplicate payloads are stored as revisit records.

Only headers are shuffled by payload digest to find each payload's original. If the originals of the
duplicated payloads can be broadcast, the pages are written without a shuffle. Otherwise they are
shuffled once by page key, so a heavily duplicated payload does not cause skew. The archives are
WARC 1.1 with one gzip member per record.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from staylake.llm.batches import to_valid_utf8
from staylake.llm.shards import (
    prepare_output_folder,
    create_file,
    repartition_files,
    find_files,
    new_shard_name,
    open_file,
    read_manifest,
    write_manifest,
)
from staylake.operators.joins import null_safe_join
from staylake.operators.lookups import prepare_lookup, fits_broadcast
from staylake.schemas import LONG, TEXT, build_schema
from staylake.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = build_schema(
    record_id=TEXT,
    record_type=TEXT,
    page_id=LONG,
    url=TEXT,
    date=TEXT,
    stated_digest=TEXT,
    original_id=TEXT,
    payload=BinaryType(),
)

# The profile that WARC 1.1 defines for a revisit whose payload equals an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 256
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    Payloads under ``min_revisit_bytes`` are not deduplicated, as a revisit would save no space.
    The writer rolls over to a new file once the current one reaches ``file_bytes``.
    """

    min_revisit_bytes: int = 100
    file_bytes: int = 1 << 30
    gzip_level: int = 4


def plan_revisits(
    pages: DataFrame, min_bytes: int = ArchiveConfig.min_revisit_bytes
) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload``, ``digest`` and, for revisits, the ``original``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Among identical payloads, the
    original is the first row ordered by ``page_id`` (nulls last), then ``url``. Rows duplicated in
    all three input columns get the same result. Payloads are never truncated. Other input columns
    are ignored, regardless of their names.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        to_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    headers = materialize(
        records.where(F.length("payload") >= min_bytes).drop("payload")
    )
    page_key = F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url")
    key_ranges = headers.groupBy("digest").agg(
        F.min(page_key).alias("original"), F.max(page_key).alias("last")
    )
    originals = materialize(
        key_ranges.where(F.col("original") != F.col("last")).drop("last")
    )
    is_revisit = page_key != F.col("original")
    if fits_broadcast(originals):
        original = F.when(is_revisit, F.col("original")).alias("original")
        joined = records.join(F.broadcast(originals), "digest", "left")
        return joined.select(*records.columns, original)
    # Materialize before distinct(), or AQE would not split the join's skewed digest partitions.
    revisits = materialize(
        headers.join(originals, "digest").where(is_revisit)
    ).distinct()
    return null_safe_join(records, revisits, ["page_id", "url", "digest"], "left")


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    settings: ArchiveConfig = ArchiveConfig(),
) -> None:
    """Write one record per row of ``plan_revisits`` to new archives in ``folder``.

    All headers are regenerated, using ``date`` or the current time. URL characters that are invalid
    in a header are percent-encoded, and a null URL becomes ``about:blank``. Empty input produces
    an empty manifest.
    """
    folder = prepare_output_folder(pages.sparkSession, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compress(record: bytes) -> bytes:
            return zlib.compress(record, settings.gzip_level, wbits=31)

        rows = _iter_rows(batches)
        for first_row in rows:
            name, record_count = new_shard_name(".warc.gz"), 0
            with create_file(folder, name) as archive:
                size = archive.write(compress(_build_warcinfo_record(name, timestamp)))
                for row in chain([first_row], rows):
                    size += archive.write(compress(_build_page_record(row, timestamp)))
                    record_count += 1
                    if size >= settings.file_bytes:
                        break
            yield pa.record_batch(
                {"name": [name], "bytes": [size], "records": [record_count]}
            )

    planned = plan_revisits(pages, settings.min_revisit_bytes)
    write_manifest(
        planned.mapInArrow(write_files, "name string, bytes long, records long"), folder
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses and revisits written by ``write_archives``, using ``RECORD_SCHEMA``.

    A revisit has a null ``payload``; its ``original_id`` references the response's ``record_id``.
    """
    return _read_files(read_manifest(spark, folder))


def read_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under ``folder``, from any crawler.

    The schema matches ``read_archives``. Payloads are returned as sent, without decoding, and
    ``page_id`` is null for records without that header.
    """
    return _read_files(find_files(spark, folder, "*.{warc,warc.gz}"))


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Join each revisit to its response, adding the response's ``page_id`` as ``refers_to``.

    ``payload`` is replaced by the named ``payload_exprs``, and a revisit inherits their values from
    its response. Only those values are shuffled; pass ``payload=F.col("payload")`` to restore full
    payloads. A revisit without an ``original_id`` falls back to the earliest response with the same
    digest. Unmatched revisits get nulls.
    """
    content = F.struct(*(expr.alias(name) for name, expr in payload_exprs.items()))
    is_response = F.col("record_type") == RESPONSE
    header_cols = [name for name in RECORD_SCHEMA.names if name != "payload"]
    projected = materialize(
        records.select(*header_cols, F.when(is_response, content).alias("content"))
    )

    join_key = F.coalesce("original_id", "stated_digest").alias("sought")
    responses = projected.where(is_response)
    revisits = projected.where(~is_response)
    original = F.struct(F.col("page_id").alias("refers_to"), "content.*")
    candidates = materialize(
        responses.withColumn("sought", F.explode(F.array("record_id", "stated_digest")))
        .join(prepare_lookup(revisits.select(join_key).distinct()), "sought")
        .select("sought", "date", "record_id", original.alias("original"))
    )
    earliest = F.min_by("original", F.struct("date", "record_id")).alias("original")
    originals = candidates.groupBy("sought").agg(earliest)
    resolved = revisits.select(*header_cols, join_key).join(
        prepare_lookup(originals), "sought", "left"
    )
    return resolved.select(*header_cols, "original.*").unionByName(
        responses.select(*header_cols, "content.*"), allowMissingColumns=True
    )


def _read_files(files: DataFrame) -> DataFrame:
    """Read the records of the listed files, streaming them to support any file size."""
    schema = to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (file["path"] for file in _iter_rows(batches)):
            open_reader = gzip.open if path.endswith(".gz") else io.BufferedReader
            with open_file(path) as raw_stream, open_reader(raw_stream) as archive:
                records, size = [], 0
                for record in _parse_records(archive):
                    records.append(record)
                    size += len(record["payload"] or b"") + 512
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, schema)

    return repartition_files(files).mapInArrow(read_partition, RECORD_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record ID, so a revisit can reference its original without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_warcinfo_record(name: str, timestamp: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": timestamp,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: staylake\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, timestamp: str) -> bytes:
    def encode_uri(url: str | None) -> str:
        return quote(url, safe=punctuation) if url else "about:blank"

    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(timestamp, page["page_id"], page["url"], digest),
        "WARC-Date": timestamp,
        "WARC-Target-URI": encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                timestamp, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": encode_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
            "WARC-Truncated": "length",
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return _serialize_record(
        headers,
        http_header % len(payload) + _BLANK_LINE + (b"" if original else payload),
    )


def _parse_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """Yield responses and revisits from a decompressed stream, raising on malformed records."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record should start here, not {version[:40]!r}")
        headers = {}
        while line := archive.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        if archive.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"The record {headers.get('warc-record-id')} is cut off")
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(_BLANK_LINE)[2]
        if (record_type := headers["warc-type"]) in (RESPONSE, REVISIT):
            yield {
                "record_id": headers["warc-record-id"],
                "record_type": record_type,
                "page_id": (
                    int(headers["warc-page-id"]) if "warc-page-id" in headers else None
                ),
                "url": headers["warc-target-uri"],
                "date": headers["warc-date"],
                "stated_digest": headers.get("warc-payload-digest"),
                "original_id": headers.get("warc-refers-to"),
                "payload": block if record_type == RESPONSE else None,
            }
