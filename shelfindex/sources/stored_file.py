"""Runs inside tasks: a file on storage that behaves like the same bytes in memory."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem


class StorageFailure(Exception):
    """Storage did not deliver a file's bytes. Unlike damage in the bytes, this fails the task, which is retried."""


class StoredFile(io.RawIOBase):
    def __init__(self, system: FileSystem, path: str):
        with _wrap_storage_errors():
            self._file = system.open_input_file(path)
            self._size, self._position = self._file.size(), 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors():
            data = (
                self._file.read_at(len(buffer), self._position)
                if self._position < self._size
                else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageFailure(str(error)) from error
