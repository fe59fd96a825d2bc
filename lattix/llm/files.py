"""Binary files in the session's shared folder, written and read inside tasks.

Every attempt of a task writes files of its own name and hands the names on
with its rows, so a repeated or lost attempt leaves a file that nobody reads
and never a torn one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

import numpy as np
from pyarrow import fs


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that a folder or file name stands for."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:/") else (fs.LocalFileSystem(), uri)


@contextmanager
def new_file(folder: str, suffix: str):
    """A new file below ``folder``: yields its name and a binary stream."""
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = resolve(name)
    system.create_dir(os.path.dirname(path), recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        yield name, out


@contextmanager
def named_file(name: str):
    """A file that appears under its name once it is complete, in place of an earlier one."""
    system, path = resolve(name)
    system.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=None) as out:
        yield out
    system.move(part, path)


def open_file(name: str):
    """A stored file for reading at any position."""
    system, path = resolve(name)
    return system.open_input_file(path)


def mapped(name: str) -> np.ndarray:
    """A stored file's bytes, memory-mapped; one from a remote store is fetched once per task."""
    system, path = resolve(name)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r") if os.path.getsize(path) else np.zeros(0, np.uint8)
    with system.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, np.uint8, "r") if copy.tell() else np.zeros(0, np.uint8)
