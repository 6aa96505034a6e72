"""Files that tasks write to and read from the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` (a path or URI) and the path on it."""
    return fs.FileSystem.from_uri(folder)


def put_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write ``<folder>/<name>.npy``.  It appears whole or not at all, so tasks may run again."""
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(array))
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if array.size else b"")
    files.move(part, f"{path}/{name}.npy")


def map_array(folder: str, name: str) -> np.ndarray:
    """Map an array of :func:`put_array` into memory.

    From a file system that can't be mapped it is first copied to a nameless
    temporary file, which goes when the array does.
    """
    files, path = open_folder(folder)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    copy = tempfile.TemporaryFile()
    with files.open_input_stream(f"{path}/{name}.npy") as source:
        while block := source.read(1 << 24):
            copy.write(block)
    copy.seek(0)
    np.lib.format.read_magic(copy)
    shape, _, dtype = np.lib.format.read_array_header_1_0(copy)
    return np.memmap(copy, dtype, "r", copy.tell(), shape) if shape[0] else np.zeros(0, dtype)
