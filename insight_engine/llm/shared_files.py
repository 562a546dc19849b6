"""Files that tasks write to and read from shared storage, by URI (file, hdfs, s3 and others)."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyarrow import fs, memory_map


@lru_cache(maxsize=64)
def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def new_name(folder: str, suffix: str) -> str:
    """An unused file name: a repeated or speculative task writes its own file, and only files named in
    the rows that Spark keeps belong to the result."""
    system, path = located(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(uri: str):
    system, path = located(uri)
    return system.open_output_stream(path, compression=None)


def open_ranges(uri: str):
    """A file for reads at any offset: memory-mapped where the storage is mounted."""
    system, path = located(uri)
    if isinstance(system, fs.LocalFileSystem):
        return memory_map(path)
    return system.open_input_file(path)


def read_range(file, offset: int, length: int):
    """A buffer over ``length`` bytes from ``offset``."""
    file.seek(offset)
    return file.read_buffer(length)
