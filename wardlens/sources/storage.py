"""A minimal wrapper around the Hadoop FileSystem API for storing job outputs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

PUBLISH_BY_RENAME_KEY = "spark.wardlens.publishByRename"
# URI schemes of file systems that support atomic directory renames.
ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs")


class Storage:
    """A client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._settings = spark.conf
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def renames_atomically(self) -> bool:
        """Return whether the scheme has atomic renames. The session config can override this."""
        is_atomic = self._files.getUri().getScheme() in ATOMIC_RENAME_SCHEMES
        return (
            self._settings.get(PUBLISH_BY_RENAME_KEY, str(is_atomic)).lower() == "true"
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> int:
        """Return the modification time of a file or directory in epoch milliseconds."""
        return self._files.getFileStatus(self._path(path)).getModificationTime()

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path(path)) if self.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self, path: str) -> Iterator[str]:
        """Recursively yield relative file paths, skipping entries that Spark treats as hidden."""
        for entry in self._files.listStatus(self._path(path)):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from (
                    f"{name}/{subpath}" for subpath in self.data_files(f"{path}/{name}")
                )
            else:
                yield name

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> bool:
        """Rename a directory and return whether it succeeded. ``target`` must not exist."""
        self._files.mkdirs(self._path(target).getParent())
        return not self.exists(target) and self._files.rename(
            *map(self._path, (source, target))
        )

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
