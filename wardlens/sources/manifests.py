"""Versioned tables with atomic commits that never rename, overwrite or delete files.

A write has three steps, and only the last one makes it visible to readers::

    _writes/<write_id>/data/part-*.parquet    data files, in a directory unique to this write
    _writes/<write_id>/manifest.json          label, schema and list of data files
    _commits/<version>-<write_id>             empty commit marker

An empty file cannot be partially written, so commits are atomic even on an object store. Readers
open only the files listed in the manifest, so files that a straggler task adds later are not part
of the table.

If several markers claim the same version, the oldest wins. Object store timestamps may have only
one-second resolution, so a writer waits for the storage clock to pass its own marker's timestamp
before checking for conflicts. Any marker it does not see at that point is newer, and cannot
replace a version that has already been reported as published.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.sources.storage import Storage

log = logging.getLogger(__name__)

WRITES, COMMITS = "_writes", "_commits"
# Backoff delays, in seconds, between polls of the storage clock.
CLOCK_RETRY_DELAYS = (0.005, 0.02, 0.1, 0.3, 0.6, 1.0, 2.0)


class Manifest(NamedTuple):
    """Metadata for one version. ``files`` are in ``folder``, relative to the table root."""

    label: str | None
    folder: str
    files: list[str]
    schema: dict | None


class VersionedTable:
    """A table of immutable versions, numbered from 1. Older versions remain readable.

    The table directory can be copied or moved as a whole. If two jobs commit the same version
    concurrently, one fails and can retry. If their markers have the same timestamp, a reader may
    see the failed job's rows for one tick of the storage clock.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._storage = Storage(spark, self.root)

    def is_started(self) -> bool:
        """Return whether a write was ever started, i.e. this is not a plain directory."""
        return self._storage.exists(f"{self.root}/{WRITES}")

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return list(self._commits())

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest of a version (default: latest)."""
        commits = self._commits()
        target_version = max(commits, default=1) if version is None else version
        if target_version not in commits:
            raise FileNotFoundError(f"{self.root} has no version {target_version}")
        return self._manifest_of(commits[target_version])

    def paths(self, version: int | None = None) -> list[str]:
        """Return the data file paths of a version (default: latest)."""
        return self._paths_of(self.manifest(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: latest) as a snapshot that later commits do not affect."""
        manifest = self.manifest(version)
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*self._paths_of(manifest))

    def publish(
        self,
        build_fn: Callable[[], DataFrame],
        label: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Publish the DataFrame from ``build_fn`` as a new version and return its number.

        ``label`` is an idempotency key: if a version already has it, that version is returned
        without calling ``build_fn``, so jobs are safe to rerun. If a concurrent run publishes the
        label first, its version is returned and this write is abandoned. ``check`` validates the
        written rows and raises to reject them.
        """
        if version := self._labelled(label, self._commits()):
            return version
        df = build_fn()
        return self.publish_files(
            lambda path: write_checked(df, path, check), label, df.schema
        )

    def publish_files(
        self,
        write_fn: Callable[[str], None],
        label: str | None = None,
        schema: StructType | None = None,
    ) -> int:
        """Call ``write_fn`` with a new path and publish the files it writes there as a version."""
        write_id = uuid.uuid4().hex
        folder = f"{WRITES}/{write_id}/data"
        write_fn(f"{self.root}/{folder}")
        files = sorted(self._storage.data_files(f"{self.root}/{folder}"))
        return self._commit(
            write_id, Manifest(label, folder, files, schema and schema.jsonValue())
        )

    def restore(self, version: int) -> int:
        """Restore an older version by committing it under a new number, without copying data."""
        return self._commit(
            uuid.uuid4().hex, self.manifest(version)._replace(label=None)
        )

    def abandoned(self) -> list[str]:
        """List uncommitted write directories, which are safe to delete while no job is writing."""
        prefix = f"{self.root}/{WRITES}"
        committed = set(self._commits().values())
        return [
            f"{prefix}/{name}"
            for name in self._storage.names(prefix)
            if name not in committed
        ]

    def _commit(self, write_id: str, manifest: Manifest) -> int:
        self._storage.create(
            self._manifest_path(write_id), json.dumps(manifest._asdict()).encode()
        )
        commits = self._commits()
        if version := self._labelled(manifest.label, commits):
            return version
        version = max(commits, default=0) + 1
        marker_path = f"{self.root}/{COMMITS}/{version:012d}-{write_id}"
        self._storage.create(marker_path)
        self._wait_until_after(self._storage.modified(marker_path), write_id)
        if self._commits()[version] != write_id:
            raise OSError(f"Another run has published version {version} of {self.root}")
        log.info("published version %d of %s", version, self.root)
        return version

    def _wait_until_after(self, timestamp: int, write_id: str) -> None:
        """Poll the storage clock, using empty probe files, until it passes ``timestamp``."""
        for attempt, delay in enumerate(CLOCK_RETRY_DELAYS):
            probe_path = f"{self.root}/{WRITES}/{write_id}/_clock-{attempt}"
            self._storage.create(probe_path)
            if self._storage.modified(probe_path) > timestamp:
                return
            time.sleep(delay)
        log.warning(
            "File times stand still at %s, so jobs must publish one at a time",
            self.root,
        )

    def _labelled(self, label: str | None, commits: Mapping[int, str]) -> int | None:
        for version, write_id in commits.items() if label else ():
            if self._manifest_of(write_id).label == label:
                return version
        return None

    def _commits(self) -> dict[int, str]:
        """Map each committed version to its write ID."""
        commits_dir = f"{self.root}/{COMMITS}"
        markers = defaultdict(list)
        for name in self._storage.names(commits_dir):
            markers[int(name.partition("-")[0])].append(name)
        for candidates in markers.values():
            if len(candidates) > 1:
                candidates.sort(
                    key=lambda name: self._storage.modified(f"{commits_dir}/{name}")
                )
        return {
            version: names[0].partition("-")[2] for version, names in markers.items()
        }

    def _manifest_path(self, write_id: str) -> str:
        return f"{self.root}/{WRITES}/{write_id}/manifest.json"

    def _manifest_of(self, write_id: str) -> Manifest:
        return Manifest(**json.loads(self._storage.read(self._manifest_path(write_id))))

    def _paths_of(self, manifest: Manifest) -> list[str]:
        return [f"{self.root}/{manifest.folder}/{name}" for name in manifest.files]


def write_checked(
    rows: DataFrame, path: str, check: Callable[[DataFrame], None] | None
) -> None:
    """Write ``rows`` to a new Parquet directory and run ``check``, if given, on the output."""
    rows.write.parquet(path)
    if check:
        check(rows.sparkSession.read.schema(rows.schema).parquet(path))


def resolve_read_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the latest version's data files for a versioned table, otherwise ``[path]``."""
    table = VersionedTable(spark, path)
    return table.paths() if table.is_started() else [path]
