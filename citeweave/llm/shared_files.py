"""Binary files that tasks write to, and read from, the cluster's shared folder.

A task attempt writes files of its own name and reports them as rows. Only the rows
of attempts that succeeded reach the manifest, so the files of a lost executor or of
a repeated task are never read.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path (file, hdfs, s3 or gs address, or a plain absolute path), and the path within it."""
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, name: str, ending: str):
    """A new file in a shared folder: yields its address and an output stream."""
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}{ending}"
    store, inner = open_store(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner, compression=None) as out:
        yield path, out


@contextmanager
def shared_file(path: str):
    """A file of a shared folder, opened for reading at any position."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        yield file
