"""Write and memory-map array files in a folder shared between tasks.

Writes are atomic: a file appears under its final name only once it is complete. Every task attempt
either writes the same content to the same name or uses a unique name, so failed and retried
attempts are safe.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillroll.sources.filesystem import Folder


def resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder to a PyArrow URI, since tasks cannot access Spark's file systems."""
    return arrow_address(Folder(spark, folder).uri())


def arrow_address(uri: str) -> str:
    """Convert a Hadoop URI to the scheme that PyArrow uses for the same storage."""
    return re.sub("^s3[an]://", "s3://", uri).rstrip("/")


@contextmanager
def new_file(address: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to `name` on success."""
    filesystem, path = fs.FileSystem.from_uri(address)
    filesystem.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(address: str, name: str) -> pa.NativeFile:
    """Open the file `name` in the folder at `address` for reading."""
    filesystem, path = fs.FileSystem.from_uri(address)
    return filesystem.open_input_file(f"{path}/{name}")


def write_arrays(address: str, stem: str, **arrays: np.ndarray) -> None:
    """Write each array to `<stem>.<name>.npy`, where `name` is its keyword."""
    for name, array in arrays.items():
        with new_file(address, f"{stem}.{name}.npy") as stream:
            np.save(stream, array)


def _is_mounted(address: str) -> bool:
    return address.startswith("file:")


def map_array(address: str, stem: str, name: str) -> np.ndarray:
    """Load an array saved by `write_arrays`, memory-mapped if mounted and downloaded otherwise."""
    filename = f"{stem}.{name}.npy"
    if _is_mounted(address):
        return np.asarray(
            np.load(f"{fs.FileSystem.from_uri(address)[1]}/{filename}", mmap_mode="r")
        )
    with open_file(address, filename) as stream:
        return np.load(pa.BufferReader(stream.read_buffer()))
