"""Helpers for directories and JSON metadata files on any file system configured for Spark."""

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> "Folder":
        self._system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the folder does not exist."""
        return [entry.getPath().getName() for entry in self._entries()]

    def folder_names(self) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        ]

    def mean_file_bytes(self) -> int:
        summary = self._system.getContentSummary(self._location)
        return summary.getLength() // max(summary.getFileCount(), 1)

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._location).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without the scheme or host."""
        return self._system.makeQualified(self._location).toUri().getPath()

    def read_note(self, name: str) -> Any:
        """Read and parse a JSON file, or return None if it does not exist."""
        json_file = self / name
        if not json_file.exists():
            return None
        stream = self._system.open(json_file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write or overwrite a human-readable JSON file. Use `commit_note` for pipeline state."""
        self.write_bytes(name, json.dumps(content, indent=2).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write or overwrite a small file."""
        stream = self._system.create((self / name)._location, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def commit_note(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. The file must not already exist."""
        tmp_name = f".draft-{uuid.uuid4().hex}"
        dest = self / name
        self.write_note(tmp_name, content)
        if dest.exists() or not self._system.rename(
            (self / tmp_name)._location, dest._location
        ):
            raise RuntimeError(f"Could not commit {dest.path}; is another run at work?")

    def _entries(self):
        return self._system.listStatus(self._location) if self.exists() else []

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class Journal:
    """A crash-safe, append-only log that stores each version of a value as a numbered JSON file."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self, default: Any = None) -> Any:
        length = self._length()
        return self._folder.read_note(str(length - 1)) if length else default

    def append(self, value: Any) -> None:
        self._folder.commit_note(str(self._length()), value)

    def _length(self) -> int:
        return max(
            (int(name) + 1 for name in self._folder.names() if name.isdigit()),
            default=0,
        )
