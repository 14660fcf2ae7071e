"""Binary files in the shared folder, from inside tasks."""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs

from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


def opened(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's address and the folder's path in it."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub("^file:/+", "/", folder)
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder


def create(folder: str) -> None:
    fs, root = opened(folder)
    fs.create_dir(root, recursive=True)


def mapped(fs: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory on a mounted file system, else read."""
    if not fs.get_file_info(path).size:
        return np.array([], kind)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with fs.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)
