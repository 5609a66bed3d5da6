"""Files in the output folder, which tasks and driver share: a local path or the URI of a store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path``, and the path as it names it."""
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    # Hadoop writes local folders as ``file:/x``; Arrow wants a plain path for them.
    return pafs.LocalFileSystem(), (path[len("file:"):] if path.startswith("file:") else path).rstrip("/")


@contextmanager
def new_file(root: str, name: str) -> Iterator:
    """A stream to the file ``name`` below ``root``, which appears under its name only when it is complete.

    A task that runs again replaces the file of the attempt before.
    """
    fs, folder = filesystem(root)
    path = f"{folder}/{name}"
    part = f"{path}.part-{uuid.uuid4().hex[:8]}"
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(part) as out:
        yield out
    fs.move(part, path)
