"""Paths on whichever file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import copy
import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, with the file system operations needed to publish a table."""

    def __init__(self, spark: SparkSession, path: object):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(jvm_path).toString().rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._path = f"{self._path}/{name}"
        return child

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, so Spark's readers treat it literally."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._native())

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._native())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{self.as_pattern()}/{pattern}")
        )
        paths = (match.getPath().toString() for match in matches or ())
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._native()):
            raise OSError(f"cannot create {self}")

    def move_to(self, target: Location) -> None:
        if not self._fs.rename(self._native(), target._native()):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete a directory recursively. Use only on directories created by the current run."""
        self._fs.delete(self._native(), True)

    def read_text(self) -> str:
        stream = self._fs.open(self._native())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = copy.copy(self)
        temp_file._path = f"{self._path}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._native(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _native(self):
        return self._hadoop_path(self._path)
