"""Read and write raw files from tasks, for formats that have no Spark source or sink.

All executors must be able to access the folder through PyArrow: a shared mount, HDFS or an object store.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources import folders


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and path. Unlike URIs, Hadoop paths are not percent-encoded."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, posixpath.join(root or "/", relative_path)


def open_input(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve_path(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    A failed task leaves no partial output visible to readers, and a retry overwrites any earlier attempt.
    """
    filesystem, resolved_path = _resolve_path(path)
    folder, name = posixpath.split(resolved_path)
    temp_path = posixpath.join(folder, f"_{name}.{uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)


def task_file_name(suffix: str) -> str:
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its qualified path. A non-empty folder is an error and is never cleared."""
    if folders.glob_paths(spark, folders.join_path(path, "*")):
        raise FileExistsError(f"{path} is not empty")
    folders.make(spark, path)
    return folders.qualify_path(spark, path)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each matching non-empty file, without reading its content."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return files.select(decoded_path.alias("path"), "length")
