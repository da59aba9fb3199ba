"""Binary shard files that tasks write directly to shared storage.

Each task attempt writes uniquely named files and returns their names as rows. Rows from successful
attempts are committed as the folder's manifest, and only files listed there are part of the output.
A lost executor or an interrupted job can therefore leave orphaned files, but never missing, partial
or duplicate records, and an interrupted job can be rerun on the same folder.
"""

import math
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.sources.commits import CommitFolder
from staylake.sources.files import Folder

_BYTES_PER_TASK = 128 << 20


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified output path for tasks, raising if ``folder`` has a committed write."""
    if _manifest_folder(spark, folder).latest():
        raise FileExistsError(f"{folder} has already been written")
    return Folder(spark, folder).qualified_path()


def new_shard_name(suffix: str) -> str:
    return f"shard-{uuid.uuid4().hex}{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(path)
    return filesystem.open_input_file(path)


def write_manifest(files: DataFrame, folder: str) -> None:
    """Trigger the write tasks for ``files`` and commit each file's ``name`` and ``bytes``."""
    _manifest_folder(files.sparkSession, folder).publish(
        files.write.parquet, replaces=True
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by ``write_manifest``, adding each file's fully qualified ``path``."""
    manifests = _manifest_folder(spark, folder)
    if not (latest := manifests.latest()):
        raise FileNotFoundError(f"No write to {folder} has finished")
    path = F.concat(F.lit(f"{Folder(spark, folder).qualified_path()}/"), "name")
    return spark.read.parquet(manifests.location(latest)).withColumn("path", path)


def find_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``bytes`` of files in ``folder`` whose names match a glob."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path", F.col("length").alias("bytes"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing to use all cores and limit the data read per task."""
    num_files, total_bytes = files.agg(F.count("*"), F.sum("bytes")).first()
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, math.ceil((total_bytes or 0) / _BYTES_PER_TASK))
    return files.repartitionByRange(max(1, min(num_files, num_tasks)), "path")


def _manifest_folder(spark: SparkSession, folder: str) -> CommitFolder:
    return CommitFolder(spark, f"{folder}/manifest")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
