"""Lightweight metadata operations on Spark's configured file system. Bulk data I/O is left to Spark."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, resolved against the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def hidden_sibling(self, label: str) -> Location:
        """Return a unique, dot-prefixed sibling path that Spark's readers ignore."""
        return Location(
            self.spark, f"{self._path.getParent().toString()}/.{label}-{uuid4().hex}"
        )

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, raising ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def set_aside(self) -> None:
        """Move this file or directory, if it exists, to a hidden sibling path as a backup."""
        if self.exists():
            self.move_to(self.hidden_sibling("replaced"))

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, document: Any) -> None:
        self.publish(json.dumps(document, indent=1).encode())

    def publish(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write."""
        staging_file = self.hidden_sibling("draft")
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.move_to(self)


class UniqueFolder(Location):
    """A directory with a unique random name. This is the only kind of path that the library can delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)


def is_complete(folder: Location) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, indicating a completed write."""
    return (folder / _SUCCESS_MARKER).exists()


def mark_complete(folder: Location) -> None:
    if not is_complete(folder):
        (folder / _SUCCESS_MARKER).publish_json({})


def write_once(df: DataFrame, folder: Location) -> None:
    """Write ``df`` as Parquet unless ``_SUCCESS`` exists, then add that marker regardless of the output committer."""
    if not is_complete(folder):
        folder.set_aside()
        df.write.option(SUCCESS_MARKER_CONF, "true").parquet(folder.path)
        mark_complete(folder)
