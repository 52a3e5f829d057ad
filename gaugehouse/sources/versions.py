"""Versioned output directories that become visible to readers only once committed.

A writer populates ``<location>/v000007`` and then adds ``_commit.json`` to it. Readers use the latest committed
version, so they never see partial output, and a failed run leaves the previous version in place. Each location
supports only one writer at a time. The owner of the location is responsible for cleaning up old versions.
"""

import json
import re
from typing import Any

from pyspark.sql import SparkSession

COMMIT_FILE = "_commit.json"

_VERSION_PATTERN = re.compile(r"v([0-9]+)")


class VersionStore:
    """Manages the versions under one location, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._highest_seen = 0

    def folder(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self.location}/v{version:06d}"

    def next(self) -> int:
        """Return the next version number, skipping any uncommitted versions left by failed runs."""
        return self._highest() + 1

    def commit(self, version: int, metadata: dict[str, Any]) -> None:
        """Make a version current by atomically writing its commit metadata."""
        commit_path = f"{self.folder(version)}/{COMMIT_FILE}"
        file_system, pending_path = _resolve_hadoop_path(
            self.spark, f"{commit_path}.pending"
        )
        stream = file_system.create(pending_path, False)
        try:
            stream.write(json.dumps(metadata, indent=1).encode())
        finally:
            stream.close()
        if not file_system.rename(
            pending_path, _resolve_hadoop_path(self.spark, commit_path)[1]
        ):
            raise OSError(f"could not commit {commit_path}")

    def current(self) -> tuple[int, dict[str, Any]] | None:
        """Return the latest committed version and its metadata, or None if there is none."""
        for version in range(self._highest(), 0, -1):
            file_system, path = _resolve_hadoop_path(
                self.spark, f"{self.folder(version)}/{COMMIT_FILE}"
            )
            if file_system.exists(path):
                stream = file_system.open(path)
                try:
                    return version, json.loads(stream.readAllBytes())
                finally:
                    stream.close()
        return None

    def started(self) -> list[int]:
        """Return every version that has a directory, whether committed or not."""
        matches = map(
            _VERSION_PATTERN.fullmatch, list_folder(self.spark, self.location)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _highest(self) -> int:
        """Return the highest version. Lists the location only once, because a stream adds a version per batch."""
        max_version = self._highest_seen or max(self.started(), default=0)
        while _exists(self.spark, self.folder(max_version + 1)):
            max_version += 1
        self._highest_seen = max_version
        return max_version


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def _exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. PySpark has no public API for these."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
