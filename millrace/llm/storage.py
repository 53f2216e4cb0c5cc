"""Direct binary file I/O from tasks, for formats that have no Spark writer.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits those rows as an index
alongside the files. Readers only open indexed files, so orphans from failed or speculative attempts are never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from millrace.sources.filesystem import FileSystem


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return the URI that tasks use to access it. Fail if it already exists."""
    filesystem = FileSystem(spark)
    filesystem.require_absent(folder)
    return filesystem.make_folder(folder)


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Generate a file name unique to the current task attempt. Names sort by partition id, then by ``file_index``."""
    return f"{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _locate(folder, name)
    return filesystem.open_output_stream(path, compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(folder, name)
    return filesystem.open_input_file(path)


def _locate(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(f"{folder}/{name}", safe="/:@"))
