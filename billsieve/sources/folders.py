"""List, read, write and move files in a flat folder that may contain millions of them."""

import os
import re
import stat
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyarrow import fs


class FileState(NamedTuple):
    """A file's modification time in microseconds since the Unix epoch, and its size in bytes."""

    changed_at: int
    size: int


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", location)


class Folder:
    """A folder on any file system that PyArrow supports."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self.filesystem, self.path = filesystem, path

    def names(self) -> Iterator[str]:
        """Yield the name of each file."""
        return (name for name, _ in self.sizes(bool))

    def sizes(self, name_filter: Callable[[str], object]) -> Iterator[tuple[str, int]]:
        """Yield the name and size in bytes of each file whose name passes `name_filter`."""
        entries = self.filesystem.get_file_info(fs.FileSelector(self.path))
        return (
            (entry.base_name, entry.size)
            for entry in entries
            if entry.is_file and name_filter(entry.base_name)
        )

    def state(self, name: str) -> FileState | None:
        """Return a file's modification time and size, or None if there is no such file."""
        entry = self.filesystem.get_file_info(f"{self.path}/{name}")
        return FileState(entry.mtime_ns // 1000, entry.size) if entry.is_file else None

    def read(self, name: str) -> bytes:
        """Read the full contents of a file."""
        with self.filesystem.open_input_stream(
            f"{self.path}/{name}", compression=None
        ) as stream:
            return stream.read()

    def write(self, name: str, content: bytes) -> None:
        """Create or overwrite a file with `content`."""
        with self.filesystem.open_output_stream(
            f"{self.path}/{name}", compression=None
        ) as stream:
            stream.write(content)

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to another folder on the same file system."""
        self.filesystem.move(f"{self.path}/{name}", f"{target.path}/{name}")


class _MountedFolder(Folder):
    """A local folder accessed through an open directory descriptor to avoid resolving its full path for each file."""

    def __init__(self, filesystem: fs.FileSystem, path: str, dir_fd: int):
        super().__init__(filesystem, path)
        self.handle = dir_fd
        self.opener = partial(os.open, mode=0o666, dir_fd=dir_fd)

    def names(self) -> Iterator[str]:
        with os.scandir(self.path) as entries:
            yield from (entry.name for entry in entries if entry.is_file())

    def sizes(self, name_filter: Callable[[str], object]) -> Iterator[tuple[str, int]]:
        return (
            (name, state.size)
            for name in filter(name_filter, self.names())
            if (state := self.state(name))
        )

    def state(self, name: str) -> FileState | None:
        try:
            file_stat = os.stat(name, dir_fd=self.handle)
        except FileNotFoundError:
            return None
        return (
            FileState(file_stat.st_mtime_ns // 1000, file_stat.st_size)
            if stat.S_ISREG(file_stat.st_mode)
            else None
        )

    def read(self, name: str) -> bytes:
        with open(name, "rb", buffering=0, opener=self.opener) as stream:
            return stream.read()

    def write(self, name: str, content: bytes) -> None:
        with open(name, "wb", opener=self.opener) as stream:
            stream.write(content)

    def move(self, name: str, target: "_MountedFolder") -> None:
        os.rename(name, name, src_dir_fd=self.handle, dst_dir_fd=target.handle)


@contextmanager
def folder_at(location: str, create: bool = False) -> Iterator[Folder]:
    """Open the folder at a Spark-style path or URI for the duration of the context."""
    filesystem, path = resolve_filesystem(location)
    if create:
        filesystem.create_dir(path)
    if (
        not isinstance(filesystem, fs.LocalFileSystem)
        or os.rename not in os.supports_dir_fd
    ):
        yield Folder(filesystem, path)
        return
    dir_fd = os.open(path, os.O_RDONLY)
    try:
        yield _MountedFolder(filesystem, path, dir_fd)
    finally:
        os.close(dir_fd)
