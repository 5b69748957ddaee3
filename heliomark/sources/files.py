"""Folder listings and small marker files, on any file system supported by the session's Hadoop configuration."""

import json
import time
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _resolve(self, name: str) -> Any:
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._resolve(name))

    def make(self, name: str = "") -> str:
        """Create a subfolder, or this folder, and return its fully qualified URI."""
        self._file_system.mkdirs(self._resolve(name))
        return self.uri(name)

    def uri(self, name: str = "") -> str:
        return self._file_system.makeQualified(self._resolve(name)).toString()

    def names_in(self, name: str) -> list[str]:
        """List a subfolder's entries in sorted order, excluding hidden and marker files. Empty if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._file_system.getContentSummary(self._resolve(name)).getLength()

    def date_in_order(self, names: Sequence[str]) -> None:
        """Set the files' modification times one second apart, ascending in the given order and ending now."""
        for mtime_seconds, name in enumerate(
            names, start=int(time.time()) - len(names) + 1
        ):
            self._file_system.setTimes(self._resolve(name), 1000 * mtime_seconds, -1)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises `FileExistsError` rather than overwriting the destination."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        self._file_system.mkdirs(self._resolve(new_name).getParent())
        if not self._file_system.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Callers must only pass paths they wrote in the same run."""
        self._file_system.delete(self._resolve(name), True)

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._resolve(temp_name))
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_name, name)
