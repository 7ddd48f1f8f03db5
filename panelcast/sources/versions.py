"""Versioned output with atomic commits.

Each write attempt goes to a new numbered directory and becomes visible only once its commit marker is written.
A job that fails midway therefore leaves the previous version intact, and nothing is ever overwritten
or deleted. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from panelcast.sources import files

COMMIT_MARKER = "_COMPLETE.json"
# Directories use Hive-style partition names so that Spark can read several versions at once and tell them apart.
VERSION = "version"

VersionMetadata = dict[str, Any]


@dataclass(frozen=True)
class Version:
    """A committed version, with its directory and the metadata recorded by its writer."""

    number: int
    folder: str
    notes: VersionMetadata


class VersionStore:
    """Looks up and commits versions under a base path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._highest_seen = 0

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in range(self._last_attempt(), 0, -1):
            marker_path = f"{self.folder(number)}/{COMMIT_MARKER}"
            if files.exists(self.spark, marker_path):
                return Version(
                    number,
                    self.folder(number),
                    json.loads(files.read_text(self.spark, marker_path)),
                )
        return None

    def publish(self, write_fn: Callable[[str], VersionMetadata]) -> Version:
        """Call `write_fn` with a new version directory, then commit it with the returned metadata."""
        number = self._last_attempt() + 1
        version_dir = self.folder(number)
        metadata = write_fn(version_dir)
        files.create_text(
            self.spark, f"{version_dir}/{COMMIT_MARKER}", json.dumps(metadata)
        )
        return Version(number, version_dir, metadata)

    def folder(self, number: int) -> str:
        return f"{self.path}/{VERSION}={number}"

    def _last_attempt(self) -> int:
        """Return the highest version number, committed or not.

        A stream creates thousands of versions, so they are listed only if there is no cached version to probe from.
        """
        if not files.exists(self.spark, self.folder(self._highest_seen)):
            matches = (
                re.fullmatch(f"{VERSION}=([0-9]+)", name)
                for name in files.list_folder(self.spark, self.path)
            )
            self._highest_seen = max(
                (int(match[1]) for match in matches if match), default=0
            )
        while files.exists(self.spark, self.folder(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen
