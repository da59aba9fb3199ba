"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._store = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._store.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or ``[]`` if the directory is missing."""
        if not self._store.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._store.listStatus(self._root)
        )

    def signature(self, name: str) -> tuple[int, int, int]:
        """Return the size in bytes, file count and modification time of a file or subdirectory."""
        path = self._hadoop_path(self._root, name)
        summary = self._store.getContentSummary(path)
        status = self._store.getFileStatus(path)
        return summary.getLength(), summary.getFileCount(), status.getModificationTime()

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        with closing(
            self._store.create(self._hadoop_path(self._root, name), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._store.open(self._hadoop_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()
