"""Small-file operations using Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spokeflow.session import PARQUET_TIMESTAMPS, overriding


class Location:
    """A file or folder path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def scheme(self) -> str:
        """Return the file system's URI scheme, even if the path omits it."""
        return self._resolve()[0].getUri().getScheme()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        return sorted(self.modification_times())

    def modification_times(self) -> dict[str, float]:
        """Return each non-hidden entry's modification time in epoch seconds, using the file system's clock."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        mtimes = {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }
        return {
            name: mtime
            for name, mtime in mtimes.items()
            if not name.startswith((".", "_"))
        }

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.create(path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def write_parquet(
        self, rows: DataFrame, *partition_columns: str, mode: str = "errorifexists"
    ) -> None:
        """Write ``rows`` to this folder as Parquet. The ``overwrite`` mode uses dynamic partition overwrite."""
        with overriding(rows.sparkSession, *PARQUET_TIMESTAMPS):
            writer = rows.write.mode(mode).options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=0
            )
            writer.partitionBy(*partition_columns).parquet(self.path)

    def new_entry(self, prefix: str) -> OwnedPath:
        """Return a new, uniquely named path under this folder."""
        return OwnedPath(self, prefix)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedPath(Location):
    """A uniquely named file or folder owned by this run. Only these paths support delete and move operations."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        """Delete the path recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the folder if needed and register it for deletion on application exit."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, both relative to this folder."""
        file_system, destination = (self / target)._resolve()
        file_system.mkdirs(destination.getParent())
        if not file_system.rename((self / source)._resolve()[1], destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")
