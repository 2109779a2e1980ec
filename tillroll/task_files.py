"""Raw binary file I/O for output that Spark's writers can't produce. Uses PyArrow so it can run inside tasks."""

from __future__ import annotations

import os
import re
import sys
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_atomically(uri: str, content: bytes | memoryview) -> None:
    """Write a file atomically via a temporary file. Safe for concurrent task attempts that write the same bytes."""
    filesystem, path = _resolve_filesystem(uri)
    folder, filename = path.rsplit("/", 1)
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    if match := re.fullmatch(r"(\w+)://([^/]+)(/.*)", uri):
        scheme, authority, path = match.groups()
        filesystem, root = fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        )
        return filesystem, root.rstrip("/") + path
    return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", uri))
