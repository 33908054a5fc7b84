"""Files on storage that driver and executors share, read and written from within tasks."""

from __future__ import annotations

import re

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _located(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


def open_input(path: str) -> NativeFile:
    """A seekable file; only what is read is fetched."""
    system, name = _located(path)
    return system.open_input_file(name)


def open_output(path: str) -> NativeFile:
    """A new file, with its folder.  Give every attempt of a task a name of its own."""
    system, name = _located(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None)
