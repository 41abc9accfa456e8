"""A job's output directory, with atomically written tables that are reused after a restart."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.runtime import get_shared_dir, create_lookup_table
from wardlens.sources.manifests import WRITES, VersionedTable, write_checked
from wardlens.sources.storage import Storage
from wardlens.sources.tables import table_path

log = logging.getLogger(__name__)


class Workspace:
    """A directory of named outputs on any Hadoop file system. Nothing is overwritten or deleted.

    Outputs are committed atomically and are not recomputed once committed. If renames are atomic,
    an output is written under ``_staging`` and renamed into place as a plain directory. Otherwise
    it is stored as the only version of a :class:`wardlens.sources.manifests.VersionedTable`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._storage = Storage(spark, self.root)
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def open(cls, spark: SparkSession, job: str, output_dir: str | None) -> Workspace:
        """Open ``output_dir``, defaulting to a new path under the session's shared directory."""
        workspace = cls(
            spark, output_dir or f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
        )
        log.info("%s writes to %s", job, workspace.root)
        return workspace

    def tied_to(
        self, data_dir: str, tables: Sequence[str] = ("visit_windows",)
    ) -> Workspace:
        """Record the input tables' fingerprint, raising if it differs from a previous run's."""
        return self.tied_to_paths({name: table_path(data_dir, name) for name in tables})

    def tied_to_paths(self, inputs: Mapping[str, str]) -> Workspace:
        """Like :meth:`tied_to`, for arbitrary named files or directories."""
        return self._tied("input", fingerprint(self.spark, inputs))

    def tied_to_settings(self, *settings: object) -> Workspace:
        """Like :meth:`tied_to`, for plain config values that the outputs depend on."""
        return self._tied("settings", _fingerprint(settings))

    def path(self, name: str) -> str:
        """Return the path of a workspace entry."""
        return f"{self.root}/{name}"

    def location(self, name: str) -> str:
        """Return the directory containing a committed output's data files."""
        versioned = self._versioned(name)
        return (
            f"{versioned.root}/{versioned.manifest().folder}"
            if versioned
            else self.path(name)
        )

    def folder(self, name: str) -> Workspace:
        """Return a workspace rooted at a subdirectory of this one."""
        return Workspace(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether an output has been committed."""
        versioned = self._versioned(name)
        return (
            bool(versioned.versions())
            if versioned
            else self._storage.exists(self.path(name))
        )

    def size(self, name: str) -> int:
        """Return the size of a committed output in bytes."""
        return self._storage.size(self.location(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, excluding uncommitted outputs."""
        entries = [
            name for name in self._storage.names(self.root) if name.startswith(prefix)
        ]
        return (
            entries
            if self._storage.renames_atomically()
            else list(filter(self.has, entries))
        )

    def read(self, *names: str) -> DataFrame:
        """Read one or more committed tables with the same schema into a single DataFrame."""
        reader, paths = self.spark.read, []
        if names[-1] in self._schemas:
            reader = reader.schema(self._schemas[names[-1]])
        for name in names:
            versioned = self._versioned(name)
            paths += versioned.paths() if versioned else [self.path(name)]
        return reader.parquet(*paths)

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Return the stored table, building it first if it does not exist.

        ``check`` validates the written rows before they are committed and raises to reject them.
        """
        if not self.has(name):
            df = build()
            self._store(name, lambda path: write_checked(df, path, check), df.schema)
            self._schemas[name] = df.schema
        return self.read(name)

    def text(self, name: str, build: Callable[[], DataFrame]) -> None:
        """Write a single-column DataFrame as text, unless the output already exists."""
        self.files(name, lambda path: build().write.text(path))

    def files(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` with a new path and commit its files, unless the output already exists."""
        if not self.has(name):
            self._store(name, write)

    def store_list(self, name: str, entries: Sequence[str]) -> None:
        """Store a short list of names as a table, unless it already exists."""
        entries_df = create_lookup_table(
            self.spark, enumerate(entries), "place int, name string"
        )
        self.table(name, lambda: entries_df.coalesce(1))

    def read_list(self, name: str) -> tuple[str, ...]:
        """Read a list written by :meth:`store_list`, in its original order."""
        return tuple(entry for _, entry in sorted(self.read(name).collect()))

    def _tied(self, kind: str, digest: str) -> Workspace:
        marker = f"_{kind}-{digest}"
        if any(name != marker for name in self.names(f"_{kind}-")):
            raise ValueError(
                f"{self.root} holds results of other {kind}; choose a new folder"
            )
        self._storage.make_folder(self.path(marker))
        return self

    def _versioned(self, name: str) -> VersionedTable | None:
        is_versioned = self._storage.exists(self.path(f"{name}/{WRITES}"))
        return VersionedTable(self.spark, self.path(name)) if is_versioned else None

    def _store(
        self, name: str, write: Callable[[str], None], schema: StructType | None = None
    ) -> None:
        if self._versioned(name) or not self._storage.renames_atomically():
            VersionedTable(self.spark, self.path(name)).publish_files(
                write, schema=schema
            )
            return
        staging_path = self.path(f"_staging/{uuid.uuid4().hex}")
        write(staging_path)
        if not self._storage.rename(staging_path, self.path(name)):
            raise OSError(
                f"Could not publish {self.path(name)}; is another run writing there?"
            )
        log.info("stored %s", self.path(name))


def fingerprint(spark: SparkSession, inputs: Mapping[str, str]) -> str:
    """Return a short hash of the inputs' names, sizes and modification times."""
    input_stats = []
    for name, location in inputs.items():
        storage = Storage(spark, location)
        input_stats.append(
            (name, storage.size(str(location)), storage.modified(str(location)))
        )
    return _fingerprint(input_stats)


def _fingerprint(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]
