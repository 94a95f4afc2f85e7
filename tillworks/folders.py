"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self._file_system.exists(self._path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry name, in sort order, that matches a glob. Only that name is fetched from the JVM."""
        sorted_statuses = self._file_system.globStatus((self / pattern)._path)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._file_system.getContentSummary(self._path).getLength()

    def first_line(self) -> str:
        """Read the first line of this UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine() or ""
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Atomically write a file to this directory. Raises `FileExistsError` if it already exists."""
        with self._publishing(name) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def concatenate(self, name: str, parts: Iterable[Location]) -> None:
        """Like `publish`, but concatenate the given files. The bytes are streamed inside the JVM."""
        with self._publishing(name) as stream:
            for part in parts:
                source = part._file_system.open(part._path)
                try:
                    source.transferTo(stream)
                finally:
                    source.close()

    @contextmanager
    def _publishing(self, name: str) -> Iterator[JavaObject]:
        temp_file = self / f".{uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp_file._path, False)
        try:
            yield stream
        finally:
            stream.close()
        if self._file_system.exists(target._path) or not self._file_system.rename(
            temp_file._path, target._path
        ):
            raise FileExistsError(target.path)

    def new_folder(self) -> OwnedFolder:
        """Return a unique subdirectory path without creating it."""
        return OwnedFolder(self.spark, (self / uuid4().hex).path)


class OwnedFolder(Location):
    """A uniquely named directory owned by this process, and therefore the only kind it may delete."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
