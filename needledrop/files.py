"""File system utilities for any Hadoop-compatible storage that Spark can access."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(path)
        self._system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(raw_path)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def rename(self, name: str) -> None:
        """Rename this path within its parent directory. The target must not exist."""
        self.move(f"{self._path.getParent().toString()}/{name}")

    def move(self, path: str) -> None:
        """Move this path within the same file system. The target must not exist."""
        target = self._hadoop_path(path)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"cannot move {self._path.toString()} to {path}")

    def find(self, pattern: str) -> dict[str, int]:
        """Map each path matching a glob under this directory to its modification time in ms."""
        statuses = self._matching(pattern)
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in statuses
        }

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob under this directory."""
        return [status.getLen() for status in self._matching(pattern)]

    def set_modified(self, mtime_ms: int) -> None:
        """Set the file's modification time, if the file system supports it."""
        self._system.setTimes(self._path, mtime_ms, -1)

    def overwrite_json(self, content: Any) -> None:
        """Overwrite a small JSON file in place. Not atomic: a crash may leave a partial file."""
        self._write(self._path, content)

    def write_json(self, content: Any) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        self._write(temp_path, content)
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _matching(self, pattern: str) -> list:
        glob = self._hadoop_path(f"{escape_glob(self._path.toString())}/{pattern}")
        return self._system.globStatus(glob) or []

    def _write(self, path: Any, content: Any) -> None:
        stream = self._system.create(path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
