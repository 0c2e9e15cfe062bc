"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Up to this many files, listing them through the JVM is faster than launching a Spark job.
_MAX_FILES_LISTED_INDIVIDUALLY = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A local, HDFS or object-store folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the full path of a child file or folder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a child file or folder exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self._files.createNewFile(self._hadoop_path(self.child(name)))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(
            self._files.create(self._hadoop_path(self.child(name)), False)
        ) as file:
            file.write(bytearray(text.encode()))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._hadoop_path(self.child(name)))) as file:
            return file.readAllBytes().decode()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a child folder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        entries = self._files.listStatus(self._hadoop_path(self.child(name)))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size of a child file or folder in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def state(self, name: str) -> str:
        """Return a fingerprint of the path, length and modification time of every file under a child path."""
        if not self.has(name):
            return "missing"
        path = self._hadoop_path(self.child(name))
        if (
            self._files.getContentSummary(path).getFileCount()
            > _MAX_FILES_LISTED_INDIVIDUALLY
        ):
            files_df = self._spark.read.load(
                escape_glob(self.child(name)), "binaryFile", recursiveFileLookup=True
            )
            return str(
                files_df.selectExpr(
                    "bit_xor(xxhash64(path, length, modificationTime))"
                ).first()[0]
            )
        file_iter = self._files.listFiles(path, True)
        file_stats = []
        while file_iter.hasNext():
            status = file_iter.next()
            file_stats.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return str(sorted(file_stats))
