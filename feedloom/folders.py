"""Folder operations on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def size_in_bytes(self) -> int:
        """Return the total size of all files at or under the path, which may be a glob pattern."""
        matches = self._system.globStatus(self._location) or []
        return sum(
            self._system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return [
            child.getPath().getName()
            for child in self._system.listStatus(self._location)
        ]

    def numbers(self, prefix: str = "") -> list[int]:
        """Return the integer suffixes of direct children named ``<prefix><n>``, sorted ascending."""
        matches = (
            re.fullmatch(rf"{re.escape(prefix)}(-?\d+)", name) for name in self.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def create(self) -> None:
        self._system.mkdirs(self._location)


class OwnedFolder(Folder):
    """A uniquely named folder created by this process. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._published: Folder | None = None
        self.create()

    def publish_as(self, target: Folder) -> None:
        """Publish the folder by atomically renaming it to ``target``."""
        self._rename(self, target)
        self._published = target

    def publish_child(self, name: str, target: Folder) -> None:
        """Publish the subfolder ``name`` by moving it to ``target``."""
        self._rename(Folder(self._spark, f"{self.path}/{name}"), target)

    def discard(self) -> None:
        """Delete the folder unless it has been published."""
        self._system.delete(self._location, True)

    def withdraw(self) -> None:
        """Delete the folder from its published location, if this process published it."""
        if self._published:
            self._system.delete(self._published._location, True)

    def discard_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)

    def _rename(self, source: Folder, target: Folder) -> None:
        if target.exists() or not self._system.rename(
            source._location, target._location
        ):
            raise FileExistsError(
                f"cannot publish {target.path}: another writer got there first"
            )
