"""Where a job keeps its tables: below a folder, or in a schema of the session's catalog.

Both kinds offer the same operations, so a job doesn't know which one it writes to.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources import storage

_VERSIONS = "_versions"


class FolderTables:
    """Parquet tables, each a folder below ``root``.

    What grows is packed with zstd, which halves the digests and records of an error log.

    ``switch`` replaces several tables at once: the new versions are written beside the old
    ones, then one small file that names them is put in place.  A reader sees all of the
    old tables or all of the new ones.  Old versions stay on disk.
    """

    # Rows are filed by the run that inserted them.
    keeps_runs = True

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _current(self) -> dict[str, str]:
        names = storage.file_names(self.spark, f"{self.root}/{_VERSIONS}")
        return json.loads(storage.read_text(self.spark, f"{self.root}/{_VERSIONS}/{max(names)}")) if names else {}

    def path(self, name: str) -> str:
        """The folder that holds the table now."""
        return f"{self.root}/{self._current().get(name, name)}"

    def exists(self, name: str) -> bool:
        # The folder alone decides: completion markers may be switched off or lost in a copy.
        return storage.exists(self.spark, self.path(name))

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def create(self, name: str, empty: DataFrame, by: str | None = None) -> None:
        """Create a table; fails where there is one, so stored rows are never replaced."""
        empty.write.mode("errorifexists").partitionBy(*[by] * bool(by)).parquet(self.path(name))

    def append(self, name: str, rows: DataFrame, by: str | None = None) -> None:
        rows.write.mode("append").option("compression", "zstd").partitionBy(*[by] * bool(by)).parquet(self.path(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path(name))

    def replace_parts(self, name: str, rows: DataFrame, by: str) -> None:
        """Replace the parts of the table that ``rows`` has values of ``by`` for; the others stay."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(self.path(name))

    def write_version(self, name: str, rows: DataFrame, by: str | None = None) -> str:
        """Write another version of a table beside the current one; returns its folder's name."""
        version = f"{name}@{uuid.uuid4().hex[:8]}"
        if by:  # few files for each part, and several tasks for a large one
            rows = rows.hint("rebalance", by)
        rows.write.option("compression", "zstd").partitionBy(*[by] * bool(by)).parquet(f"{self.root}/{version}")
        return version

    def read_version(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{version}")

    def switch(self, versions: dict[str, str]) -> None:
        """Make the given versions the current ones, all in one step."""
        number = max(map(int, storage.file_names(self.spark, f"{self.root}/{_VERSIONS}")), default=0) + 1
        storage.write_text(self.spark, f"{self.root}/{_VERSIONS}/{number:08d}", json.dumps(self._current() | versions))


class CatalogTables:
    """Named tables of one catalog schema, stored in a format such as 'parquet' or 'orc'.

    A missing schema is created, at ``location`` or the catalog's own place for it.
    """

    keeps_runs = False

    def __init__(self, spark: SparkSession, schema: str, storage_format: str = "parquet", location: str | None = None):
        self.spark, self.schema, self.format = spark, schema, storage_format
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}" + (f" LOCATION '{location}'" if location else ""))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{name}")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.table(f"{self.schema}.{name}")

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        rows.write.format(self.format).mode(mode).saveAsTable(f"{self.schema}.{name}")

    def create(self, name: str, empty: DataFrame, by: str | None = None) -> None:
        self._write(name, empty, "errorifexists")

    def append(self, name: str, rows: DataFrame, by: str | None = None) -> None:
        self._write(name, rows, "append")

    def replace(self, name: str, rows: DataFrame) -> None:
        self._write(name, rows, "overwrite")


Tables = FolderTables | CatalogTables


def tables_at(spark: SparkSession, place: str | Tables) -> Tables:
    """The tables below a folder, or the given ones."""
    return FolderTables(spark, place) if isinstance(place, str) else place
