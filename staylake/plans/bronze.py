"""Bronze layer: raw listing snapshots, one row per listing and quarter, plus quarantined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import schemas
from staylake.operators.joins import null_safe_join, split_by_keys
from staylake.operators.keys import count_keys
from staylake.operators.layout import (
    scale_shuffle_partitions,
    limit_scan_partition_size,
    repartition_if_small,
    estimate_size_bytes,
)
from staylake.operators.lookups import (
    prepare_lookup,
    broadcast_if_small,
    hint_shuffle_hash,
)
from staylake.scratch import materialize
from staylake.sources.tables import ParquetTable

KEY = ["id", "quarter", "year"]
COLUMNS = schemas.LISTINGS_RAW.names
# KEY with null ids replaced by the row hash, to avoid skew from shuffling them to one task.
_BUCKET_KEY = ["slot", "quarter", "year"]

# Validation verdicts assigned to rows during a load.
ACCEPTED = "accepted"
NULL_KEY = "null_key"
CONFLICT = "conflict"
KEY_EXISTS = "key_taken"
LATE_CONFLICT = "late_conflict"
# Tombstone that invalidates earlier entries for the same row.
_RETIRED = "retired"

_METADATA_COLUMNS = {
    "copies": schemas.LONG,
    "fingerprint": schemas.LONG,
    "verdict": schemas.TEXT,
}


def drop_blocked(listings: DataFrame, blocked: DataFrame) -> DataFrame:
    """Drop rows whose id is blocked in their city; the same id in other cities is kept."""
    return listings.join(broadcast_if_small(blocked), ["id", "city"], "left_anti")


def select_blocked(listings: DataFrame, blocked: DataFrame) -> DataFrame:
    return listings.join(broadcast_if_small(blocked), ["id", "city"], "left_semi")


def without_nans(listings: DataFrame) -> DataFrame:
    return listings.replace(float("nan"), None)


def validate_delivery(delivery: DataFrame, blocked: DataFrame) -> DataFrame:
    """Deduplicate a delivery, drop blocked rows, and add ``copies`` and ``verdict``.

    Comparing all 78 columns is expensive and rarely needed. A first pass over the key columns finds
    keys that are null, duplicated or have a blocked id; all other rows are accepted directly.
    """
    blocked_ids = broadcast_if_small(
        blocked.select("id", F.lit(True).alias("blocked")).distinct()
    )
    keys = (
        count_keys(delivery, KEY)
        .join(blocked_ids, "id", "left")
        .filter("broken OR blocked")
    )
    flagged, valid = map(without_nans, split_by_keys(delivery, keys, KEY))
    accepted = repartition_if_small(
        valid, estimate_size_bytes(delivery), "id"
    ).withColumns({"copies": F.lit(1).cast("long"), "verdict": F.lit(ACCEPTED)})

    deduped = drop_blocked(
        flagged.groupBy(COLUMNS).agg(F.count("*").alias("copies")), blocked
    )
    deduped = deduped.withColumn("slot", F.coalesce("id", _fingerprint()))
    keyed_row_count = F.sum(F.when(F.isnotnull("id"), F.col("copies")))
    rows_per_key = deduped.groupBy(_BUCKET_KEY).agg(
        keyed_row_count.alias("rows_with_key")
    )
    verdict = (
        F.when(F.isnull("id"), NULL_KEY)
        .when(F.col("copies") < F.col("rows_with_key"), CONFLICT)
        .otherwise(ACCEPTED)
    )
    counted = null_safe_join(deduped, rows_per_key, _BUCKET_KEY, "left")
    return accepted.unionByName(
        counted.withColumn("verdict", verdict).select(accepted.columns)
    )


def _fingerprint() -> Column:
    """Hash a row to distinguish rows sharing a key. Includes null flags as xxhash64 skips nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in COLUMNS)})"
    )


def snapshot_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table for a bronze export. An incomplete export is treated as missing."""
    return ParquetTable(spark, path, schemas.LISTINGS_RAW)


class BronzeTable:
    """All distinct delivered rows, partitioned by verdict.

    Accepted and quarantined rows are partitions of one append-only table, so each load is a single
    atomic write and earlier loads are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.extend_schema(schemas.LISTINGS_RAW, **_METADATA_COLUMNS)
        self._stored = ParquetTable(
            spark, path, schema, partition_by=["verdict", "year", "quarter"]
        )

    def version(self) -> int:
        """Return the latest commit number, or 0 if none. Each load that writes rows raises it."""
        latest = self._stored.commits.latest()
        return latest.number if latest else 0

    def advance_version(self) -> None:
        """Bump the version without adding rows, making all downstream tables stale."""
        self._stored.write(self._stored.read().limit(0), "append")

    def load(
        self, delivery: DataFrame, blocked: DataFrame, withdraw: bool = False
    ) -> None:
        """Append a delivery. Previously loaded rows are skipped, so the load is idempotent.

        A different row with an existing key is quarantined. With ``withdraw``, the existing row is
        also permanently withdrawn, as if both had arrived in the same delivery.
        """
        with limit_scan_partition_size(delivery.sparkSession), scale_shuffle_partitions(
            delivery
        ):
            rows = validate_delivery(delivery, blocked).withColumn(
                "fingerprint", _fingerprint()
            )
            if self._stored.exists():
                new_rows = self._unseen(rows, self._same_keys(delivery), withdraw)
                self._stored.write(
                    new_rows, "append", check=lambda written: not written.isEmpty()
                )
            else:
                self._stored.write(rows, "append")

    def apply_block_list(self, blocked: DataFrame) -> None:
        """Tombstone blocked rows and accept the rows that conflicted only with them.

        The result is the same as applying the list at every load. Only the affected rows are
        written, in a single append; a list that blocks nothing new is a no-op.
        """
        ledger = self.ledger()
        blocked_rows = materialize(select_blocked(ledger, blocked))
        if blocked_rows.isEmpty():
            return
        affected_keys = prepare_lookup(blocked_rows.select(*KEY).dropna().distinct())
        remaining = materialize(
            drop_blocked(ledger.join(affected_keys, KEY, "left_semi"), blocked)
        )
        counts = remaining.groupBy(KEY).agg(
            F.count_distinct("fingerprint").alias("versions")
        )
        resolved = remaining.join(
            prepare_lookup(counts.filter("versions = 1")), KEY, "left_semi"
        )

        tombstones = blocked_rows.unionByName(resolved).withColumn(
            "verdict", F.lit(_RETIRED)
        )
        accepted = resolved.dropDuplicates(KEY).withColumn("verdict", F.lit(ACCEPTED))
        self._stored.write(tombstones.unionByName(accepted), "append")

    def read(self, version: int | None = None) -> DataFrame:
        """Return the accepted rows with the 78 raw columns, optionally as of ``version``."""
        ledger = self.ledger(version)
        accepted = ledger.filter(F.col("verdict") == ACCEPTED)
        if self._stored.has_partition(LATE_CONFLICT):
            accepted = accepted.join(
                prepare_lookup(self._withdrawn_keys(ledger)), KEY, "left_anti"
            )
        return accepted.to(schemas.LISTINGS_RAW)

    def quarantine(self) -> DataFrame:
        """Return the rejected and withdrawn rows, each with its ``reason``."""
        ledger = self.ledger().withColumn("reason", F.col("verdict"))
        withdrawn = (
            ledger.filter(F.col("verdict") == ACCEPTED)
            .join(self._withdrawn_keys(self.ledger()), KEY, "left_semi")
            .withColumn("reason", F.lit("withdrawn"))
        )
        rejected = ledger.filter(F.col("verdict") != ACCEPTED).unionByName(withdrawn)
        return rejected.to(
            schemas.extend_schema(
                schemas.LISTINGS_RAW, copies=schemas.LONG, reason=schemas.TEXT
            )
        )

    def entries(self) -> DataFrame:
        """Return every entry as written, without applying tombstones."""
        return self._stored.read_with_commit()

    def ledger(self, version: int | None = None) -> DataFrame:
        """Return the rows left after tombstones, with ``verdict``, ``copies`` and ``commit``."""
        entries = self.entries()
        if version is not None:
            entries = entries.filter(F.col("commit") <= version)
        if not self._stored.has_partition(_RETIRED):
            return entries
        row_key = [*KEY, "fingerprint"]
        is_retired = F.col("verdict") == _RETIRED
        tombstones = (
            entries.filter(is_retired)
            .groupBy(row_key)
            .agg(F.max("commit").alias("retired_by"))
        )
        return (
            null_safe_join(
                entries.filter(~is_retired), prepare_lookup(tombstones), row_key, "left"
            )
            .filter(F.isnull("retired_by") | (F.col("commit") >= F.col("retired_by")))
            .drop("retired_by")
        )

    def ids_changed_since(self, version: int) -> DataFrame:
        """Return the ``id`` of every row added or removed after ``version``."""
        return self.entries().filter(F.col("commit") > version).select("id")

    def export_snapshot(self, path: str) -> DataFrame:
        """Export the accepted rows to ``path`` unless a complete export exists, then read it."""
        snapshot = snapshot_table(self._stored.spark, path)
        snapshot.write(self.read(), "ignore")
        return snapshot.read()

    @staticmethod
    def _withdrawn_keys(ledger: DataFrame) -> DataFrame:
        return ledger.filter(F.col("verdict") == LATE_CONFLICT).select(*KEY).distinct()

    def _same_keys(self, delivery: DataFrame) -> DataFrame:
        """Return stored entries matching the delivery's keys; small unless it is a redelivery."""
        keys = materialize(delivery.select(*KEY).distinct())
        entries = self._same_periods(keys).select(*KEY, "fingerprint", "verdict")
        return materialize(null_safe_join(entries, keys, KEY, "left_semi"))

    def _same_periods(self, delivery: DataFrame) -> DataFrame:
        """Return the stored rows in the delivery's period range, pruning other partitions."""
        bounds = delivery.agg(
            F.min("year"), F.max("year"), F.min("quarter"), F.max("quarter")
        )
        min_year, max_year, min_quarter, max_quarter = bounds.first()
        return self.ledger().filter(
            F.col("year").between(min_year, max_year)
            & F.col("quarter").between(min_quarter, max_quarter)
        )

    @staticmethod
    def _unseen(incoming: DataFrame, existing: DataFrame, withdraw: bool) -> DataFrame:
        """Update verdicts for conflicts with existing keys and drop rows that are already stored."""
        candidates = (
            existing if withdraw else existing.filter(F.col("verdict") == ACCEPTED)
        )
        conflict = F.lit(LATE_CONFLICT if withdraw else KEY_EXISTS).alias("clash")
        existing_keys = (
            candidates.select(*KEY, conflict).toDF(*_BUCKET_KEY, "clash").distinct()
        )
        checked = (
            incoming.withColumn("slot", F.coalesce("id", "fingerprint"))
            .join(hint_shuffle_hash(materialize(existing_keys)), _BUCKET_KEY, "left")
            .withColumn(
                "verdict",
                F.coalesce(F.when(F.isnotnull("id"), F.col("clash")), "verdict"),
            )
        )

        # A quarantined row may be redelivered on its own to resolve a conflict, so only rows
        # that are not accepted in this load count as duplicates.
        loaded = existing.select(*KEY, "fingerprint", F.lit(False).alias("accepted"))
        checked = checked.withColumn("accepted", F.col("verdict") == ACCEPTED)
        return null_safe_join(
            checked, hint_shuffle_hash(loaded), loaded.columns, "left_anti"
        )
