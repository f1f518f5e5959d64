"""Write binary files and read byte ranges from tasks, on storage shared by all executors.

Spark's own writers cannot produce these files, so I/O goes through ``pyarrow.fs`` to a mounted folder, HDFS or an
object store. Each task attempt writes to unique file names. Spark keeps the output rows of only one attempt, so
those rows never reference a file that another attempt has written to.
"""

import gzip
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

_GZIP_LEVEL = 4
_MAX_OPEN_FILES = 16


class Extent(NamedTuple):
    """The location of a gzip member: a file name relative to the folder, and a byte range."""

    file: str
    offset: int
    length: int


class MemberWriter:
    """Appends separately compressed gzip members to a file, so that each can be read independently."""

    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self.name = name
        self.size = 0
        self._stream = stream

    def append(self, content: bytes) -> Extent:
        extent = Extent(
            self.name,
            self.size,
            self._stream.write(gzip.compress(content, _GZIP_LEVEL, mtime=0)),
        )
        self.size += extent.length
        return extent


class SharedFolder:
    """Reads and writes files under a URI from within a task. Use as a context manager to close open input files."""

    def __init__(self, uri: str) -> None:
        self._files, self._root = FileSystem.from_uri(uri)
        self._open: dict[str, pa.NativeFile] = {}
        self._created = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._open:
            self._open.popitem()[1].close()

    @contextmanager
    def create(self, subfolder: str, suffix: str) -> Iterator[MemberWriter]:
        """Yield a writer for a new file, which has a temporary ``.open`` suffix until the ``with`` block succeeds."""
        task = TaskContext.get()
        name = f"{subfolder}/{task.partitionId():05d}-{task.taskAttemptId()}-{self._created}{suffix}"
        self._created += 1
        path = f"{self._root}/{name}"
        self._files.create_dir(posixpath.dirname(path))
        with self._files.open_output_stream(
            f"{path}.open", buffer_size=1 << 20
        ) as stream:
            yield MemberWriter(name, stream)
        self._files.move(f"{path}.open", path)

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Fetch one gzip member with a range read and decompress it."""
        if file not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            self._open[file] = self._files.open_input_file(f"{self._root}/{file}")
        return gzip.decompress(self._open[file].read_at(length, offset))
