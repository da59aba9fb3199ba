"""Stream files from a landing directory with exactly-once micro-batch writes."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staylake.scratch import scratch_path
from staylake.session import clone_session
from staylake.sources.tables import KeyedTable, ParquetTable

BatchWriter = Callable[[DataFrame, int], None]

STATE_PARTITIONS_SETTING = "spark.staylake.statePartitions"
# Streaming state grows with the number of listings, so store it on disk instead of the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of Parquet files in ``folder``, with the ``checkpoint`` location for its query.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    processes the available files and stops, resuming from its checkpoint on restart.
    ``state_partitions`` cannot change after the first run. It defaults to
    ``spark.staylake.statePartitions``, or to one partition per core if that is unset.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        """Read the stream in a cloned session to leave the caller's config unchanged."""
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        partitions = self.state_partitions or self.spark.conf.get(
            STATE_PARTITIONS_SETTING, num_cores
        )
        settings = {
            **_ROCKSDB_SETTINGS,
            "spark.sql.shuffle.partitions": str(partitions),
        }
        reader = clone_session(self.spark, settings).readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def start(self, stream_df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``write_batch``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
        return writer.start(outputMode="update", checkpointLocation=self.checkpoint)


def make_idempotent_writer(
    table: ParquetTable | KeyedTable, write_batch: BatchWriter
) -> BatchWriter:
    """Wrap ``write_batch`` to skip a batch that is already committed to ``table``.

    The table's ``progress`` holds the last committed batch ID. Spark replays a batch if the query
    stopped between writing it and updating the checkpoint.
    """

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.progress()
        if last_batch_id is None or last_batch_id < batch_id:
            write_batch(batch_df, batch_id)
        elif last_batch_id == batch_id:
            # The batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                "The table is ahead of this checkpoint: another job has written it"
            )

    return write_if_new


def stage_backfill(df: DataFrame, num_batches: int = 3) -> FileStreamSource:
    """Stage ``df`` in a new landing directory for a backfill of about ``num_batches`` batches."""
    spark = df.sparkSession
    root = scratch_path(spark, "replay")
    landing_dir = f"{root}/landing"
    rows_per_file = max(1, math.ceil(df.count() / num_batches))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        landing_dir, compression="zstd"
    )

    num_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    return FileStreamSource(
        spark, landing_dir, f"{root}/checkpoint", math.ceil(num_files / num_batches)
    )
