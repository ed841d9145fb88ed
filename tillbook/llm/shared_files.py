"""Read and write files on shared storage from within Spark tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path or URI to an Arrow file system and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def write_arrays(location: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Write named arrays to one uncompressed Arrow file and return its size in bytes.

    The write is atomic, so a retried or speculative task can safely repeat it.
    """
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(x)], x)
            for name, x in arrays.items()
        }
    )
    file_system, path = resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write_batch(batch)
        size = stream.tell()
    file_system.move(temp_path, path)
    return size


def load_arrays(location: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`write_arrays`. Mounted files are memory-mapped; remote files are downloaded."""
    file_system, path = resolve_filesystem(location)
    with file_system.open_input_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def add_key_prefix(
    prefix: str, arrays: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Prefix each array's key so that several structures can share one file."""
    return {f"{prefix}.{name}": array for name, array in arrays.items()}


def extract_by_prefix(
    prefix: str, arrays: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Select the arrays under ``prefix`` and strip it from their keys. The inverse of :func:`add_key_prefix`."""
    return {
        name.removeprefix(f"{prefix}."): x
        for name, x in arrays.items()
        if name.startswith(f"{prefix}.")
    }
