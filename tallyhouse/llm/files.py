"""Binary file I/O from Spark tasks on any shared file system Arrow supports: mounts, HDFS, S3, GCS."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyhouse.sources.files import SharedPath


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder for tasks and return its fully qualified URI. The folder must not already exist."""
    folder = SharedPath(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.make_folder()
    return folder.qualified()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading from within a task, given its fully qualified URI."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from within a task.

    A task retry overwrites the file. A failed attempt leaves only a hidden temporary file, which readers ignore.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
