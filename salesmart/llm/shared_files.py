"""Binary files in a folder that the whole cluster shares, written and read inside tasks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@contextmanager
def written_whole(path: str) -> Iterator[Callable[[bytes], int]]:
    """A writer to ``path``. The file appears under its name only when complete, so a task that is
    repeated or runs twice leaves one whole file."""
    store, name = open_store(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    draft = f"{name}.{uuid4().hex}.part"
    with store.open_output_stream(draft, compression=None) as out:
        yield out.write
    store.move(draft, name)
