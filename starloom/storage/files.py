"""Small-file I/O and directory listing through Spark's configured Hadoop file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. This class never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or this directory itself if no name is given."""
        return self._files.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if none match."""
        entries = self._files.globStatus(self._child(pattern)) or ()
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        entries = self._files.globStatus(self._child(pattern)) or ()
        return [entry.getPath().toString() for entry in entries]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        if not self._files.exists(target_path):
            raise OSError(f"could not publish {self.path}/{name}")
        return False

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
