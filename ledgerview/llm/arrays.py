"""Numpy arrays in a shared folder, written by some tasks and memory-mapped by others."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs


class ArrayFolder:
    """Arrays stored by name in a folder that all executors can reach.

    On a shared disk they are mapped in place. From other stores (HDFS, S3) a
    task first copies an array to its own disk, in a file that vanishes with it.
    """

    def __init__(self, folder: str):
        self.folder = re.sub(r"^file:/*", "file:///", folder)

    def _open(self) -> tuple[fs.FileSystem, str]:
        if self.folder.startswith("/"):
            return fs.LocalFileSystem(), self.folder
        return fs.FileSystem.from_uri(self.folder)

    def save(self, name: str, array: np.ndarray) -> None:
        """Store an array; it appears under its name only when complete, so a task can be repeated."""
        store, root = self._open()
        store.create_dir(root, recursive=True)
        part = f"{root}/{name}.{uuid.uuid4().hex}.part"
        with store.open_output_stream(part) as out:
            np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
        store.move(part, f"{root}/{name}.npy")

    def load(self, name: str) -> np.ndarray:
        store, root = self._open()
        if isinstance(store, fs.LocalFileSystem):
            return np.load(f"{root}/{name}.npy", mmap_mode="r")
        with tempfile.NamedTemporaryFile(suffix=".npy") as copy, store.open_input_stream(f"{root}/{name}.npy") as source:
            while block := source.read(1 << 22):
                copy.write(block)
            copy.flush()
            return np.load(copy.name, mmap_mode="r")
