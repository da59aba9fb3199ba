"""Test WARC round trips, byte layout and parity with SQL. Pages and URLs are synthetic."""

import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from staylake.llm import queries
from staylake.llm.sql import ARCHIVED_PAGES
from staylake.llm.warc import (
    ArchiveConfig,
    plan_revisits,
    read_archives,
    read_crawl,
    resolve_revisits,
    write_archives,
)
from staylake.operators.lookups import BROADCAST_LIMIT_SETTING
from staylake.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.made_up import with_conflicting_columns
from tests.made_up import table, collect_sorted_tuples

DUPLICATE_PAYLOAD = "é" * 50
# A payload that mimics a WARC record boundary.
PAYLOAD_WITH_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 9


def create_pages_df(spark, rows):
    pages_df = table(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(pages_df.repartition(3))


def read_resolved_pages(spark, archive_dir):
    return resolve_revisits(
        read_archives(spark, str(archive_dir)), html=F.col("payload").cast("string")
    )


def test_records_match_reference_sql(spark, sample_rows, tmp_path, as_on_a_cluster):
    payloads = [
        None,
        "",
        DUPLICATE_PAYLOAD,
        DUPLICATE_PAYLOAD[1:] + "e",
        PAYLOAD_WITH_WARC_HEADER,
        "<p>x" * 500_000,
    ] * 3
    payloads += [DUPLICATE_PAYLOAD] * 2000 + [
        page["html"] for page in sample_rows("pages")
    ]
    rows = [
        (50 - n, f"http://example.org/{n}", html) for n, html in enumerate(payloads)
    ]
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")

    expected = connection.sql(ARCHIVED_PAGES).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_duplicate_payloads_do_not_shuffle_pages(spark, configure, capsys):
    pages_df = materialize(
        create_pages_df(
            spark, [(n, f"http://a/{n}", DUPLICATE_PAYLOAD) for n in range(20_000)]
        )
    )
    configure(
        {BROADCAST_LIMIT_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )

    planned_df = plan_revisits(pages_df)
    planned_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_tuples(planned_df.groupBy("original.page_id").count()) == [
        (None, 1),
        (0, 19_999),
    ]


def test_no_aggregate_blocks_skew_splitting_of_digest_joins(
    spark, tmp_path, as_on_a_cluster, stored_plans
):
    pages_df = create_pages_df(
        spark, [(n, None, DUPLICATE_PAYLOAD if n % 2 else "") for n in range(100)]
    )
    with stored_plans() as plans:
        write_archives(pages_df, str(tmp_path))
        read_resolved_pages(spark, tmp_path)

    post_join_plans = [plan.partition("Join")[0] for plan in plans if "Join" in plan]
    assert len(post_join_plans) > 1 and not any(
        "Aggregate" in operators for operators in post_join_plans
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1000000"])
def test_edge_case_rows_round_trip_through_small_files(
    spark, tmp_path, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rows = [(2, "http://a/", DUPLICATE_PAYLOAD)] * 2 + [
        (3, "http://b/ ü\r\nX: 1", DUPLICATE_PAYLOAD)
    ] * 2
    rows += [
        (None, None, DUPLICATE_PAYLOAD),
        (3, "", PAYLOAD_WITH_WARC_HEADER),
        (4, "http://c/", None),
    ]
    write_archives(
        create_pages_df(spark, rows),
        str(tmp_path),
        settings=ArchiveConfig(file_bytes=1),
    )

    assert len(list(tmp_path.glob("*.warc.gz"))) == len(rows)
    assert collect_sorted_tuples(
        read_resolved_pages(spark, tmp_path), "page_id", "url", "refers_to", "html"
    ) == [
        (None, "about:blank", 2, DUPLICATE_PAYLOAD),
        *[(2, "http://a/", None, DUPLICATE_PAYLOAD)] * 2,
        (3, "about:blank", None, PAYLOAD_WITH_WARC_HEADER),
        *[(3, "http://b/%20%C3%BC%0D%0AX:%201", 2, DUPLICATE_PAYLOAD)] * 2,
        (4, "http://c/", None, ""),
    ]


def test_records_are_gzip_members_and_payloads_are_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark,
        [(1, "http://a/", DUPLICATE_PAYLOAD), (2, "http://b/", DUPLICATE_PAYLOAD)],
    )
    write_archives(pages_df, str(tmp_path), datetime(2024, 5, 6, tzinfo=UTC))

    records = {}
    for remaining in (file.read_bytes() for file in tmp_path.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header_text, _, block = (
                decompressor.decompress(remaining).decode().partition("\r\n\r\n")
            )
            headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_text))
            assert header_text.startswith("WARC/1.1\r\n") and block.endswith("\r\n\r\n")
            assert int(headers["Content-Length"]) == len(block.encode()) - 4
            records[headers["WARC-Type"]], remaining = (
                headers,
                block,
            ), decompressor.unused_data

    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert (
        DUPLICATE_PAYLOAD in response_block and DUPLICATE_PAYLOAD not in revisit_block
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-05-06T00:00:00Z"
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == "sha256:" + hashlib.sha256(DUPLICATE_PAYLOAD.encode()).hexdigest()
    )


def test_ignores_orphan_files_and_rejects_truncated_archives(spark, tmp_path):
    write_archives(
        create_pages_df(spark, [(1, "http://a/", DUPLICATE_PAYLOAD)]), str(tmp_path)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "shard-of-a-lost-task.warc.gz").write_bytes(archive.read_bytes())
    assert read_archives(spark, str(tmp_path)).count() == 1

    archive.write_bytes(gzip.compress(gzip.decompress(archive.read_bytes())[:-20]))
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_failed_write_is_not_readable_and_can_be_retried(spark, tmp_path):
    pages_df = create_pages_df(spark, [(1, "http://a/", DUPLICATE_PAYLOAD)])
    with pytest.raises(Exception, match="compression level"):
        write_archives(pages_df, str(tmp_path), settings=ArchiveConfig(gzip_level=99))
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))

    write_archives(pages_df, str(tmp_path))
    assert collect_sorted_tuples(
        read_resolved_pages(spark, tmp_path), "page_id", "html"
    ) == [(1, DUPLICATE_PAYLOAD)]


def test_external_crawl_revisits_are_resolved_by_digest(spark, tmp_path):
    def build_record(record_id, record_type, digest, body=""):
        block = f"HTTP/1.0 200 OK\r\n\r\n{body}"
        return (
            f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
            f"WARC-Date: 202{record_id}-01-01T00:00:00Z\r\nWARC-Target-URI: http://a/{record_id}\r\n"
            f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http\r\n"
            f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        ).encode()

    first_records = [
        build_record(0, "request", "A"),
        build_record(1, "response", "A", "Hi"),
        build_record(2, "revisit", "B"),
    ]
    later_records = [
        build_record(3, "response", "A", "Hi"),
        build_record(4, "revisit", "A"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "first.cdx").write_text("an index")
    (tmp_path / "later on").mkdir()
    (tmp_path / "later on" / "part.warc.gz").write_bytes(
        b"".join(map(gzip.compress, later_records))
    )

    records_df = resolve_revisits(
        read_crawl(spark, str(tmp_path)), payload=F.col("payload")
    )
    assert collect_sorted_tuples(records_df, "url", "record_type", "payload") == [
        ("http://a/1", "response", b"Hi"),
        ("http://a/2", "revisit", None),
        ("http://a/3", "response", b"Hi"),
        ("http://a/4", "revisit", b"Hi"),
    ]


def test_empty_input_produces_empty_archive_that_is_not_overwritten(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path))

    assert read_resolved_pages(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, []), str(tmp_path))
