"""File I/O inside Spark tasks, for formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns their paths. Spark commits those rows as the
directory's manifest, so readers never see orphaned files from failed or speculative attempts.
"""

from __future__ import annotations

import io
import re
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

MANIFEST = "manifest"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def create_file(
    folder_uri: str, file_index: int, extension: str
) -> tuple[str, pa.NativeFile]:
    """Create a part file for this task and return its URI and stream. Names sort by partition, then ``file_index``."""
    uri = f"{folder_uri}/part-{TaskContext.get().partitionId():07d}-{file_index:06d}-{uuid4().hex[:12]}.{extension}"
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return uri, filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None)


def open_seekable(uri: str) -> io.BufferedReader:
    """Open a buffered, seekable reader suited to small reads and short backward seeks."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)


def distribute_files(files: DataFrame, most_tasks: int = 100_000) -> DataFrame:
    """Repartition a file listing by ``path``, since each row represents far more work than its size suggests.

    Above ``most_tasks`` files, each task gets several, so that the stage stays small enough to schedule.
    """
    return files.repartitionByRange(min(max(files.count(), 1), most_tasks), "path")
