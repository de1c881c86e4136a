"""Parquet table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new data, so a failed job leaves nothing to read.
Here every write goes to a new folder, and a load commits by adding one versioned manifest that lists each table's
folders and the load's progress. Readers use the latest manifest. A store supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countinghouse.sources.files import Folder
from countinghouse.sources.scratch import create_scratch_folder, create_local_dataframe

# Every load is retained, so favour compression ratio over a small gain in speed.
COMPRESSION = "zstd"


class NotLoaded(KeyError):
    """Raised when the requested table or layer does not exist in the store."""


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one store version, isolated from later loads."""

    def __init__(self, store: "TableStore", version: int, manifest: dict):
        self.spark = store.spark
        self.version = version
        self.progress: dict = manifest["progress"]
        self._root = store.tables_root
        self._tables: dict[str, dict] = manifest["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise NotLoaded(f"{name} has not been loaded into {self._root}")
        return self.spark.read.schema(self._tables[name]["schema"]).parquet(
            *self.folders(name)
        )

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def or_empty(self, name: str, schema: str) -> DataFrame:
        """Return the table, or an empty DataFrame with the given schema if it does not exist yet."""
        return (
            self[name]
            if name in self
            else create_local_dataframe(self.spark, [], schema)
        )

    def first_folder(self, name: str) -> DataFrame:
        """Read the table as of its last overwrite, excluding later appends."""
        return self.spark.read.schema(self._tables[name]["schema"]).parquet(
            self.folders(name)[0]
        )

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's Parquet folders."""
        metadata = self._tables[name]
        return [
            f"{self._root}/{metadata.get('written_as', name)}/{folder}"
            for folder in metadata["folders"]
        ]


class Load(Snapshot):
    """A write transaction. It reads its own writes, which are invisible to other readers until committed."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        return self._write(name, df, kept=[])

    def append(
        self,
        name: str,
        df: DataFrame,
        keep: int | None = None,
        options: Mapping | None = None,
    ) -> DataFrame:
        """Append `df` to the table, creating it if needed, and return only the new rows, read back from storage.

        If `keep` is set, retain the first `keep` folders and replace the rest. `options` are passed to the writer.
        """
        if name not in self:
            return self._write(name, df, [], options)
        metadata = self._tables[name]
        return self._write(
            name,
            df.to(StructType.fromDDL(metadata["schema"])),
            metadata["folders"][:keep],
            options,
        )

    def narrow(self, name: str, columns: Iterable[str], whole: str) -> None:
        """Restrict the table's schema to `columns`. The table `whole` exposes the same files with all columns."""
        self._tables[whole] = self._tables[name] | {"written_as": name}
        self._tables[name]["schema"] = self[whole].select(*columns).schema.toDDL()

    def fill_if_empty(self, name: str, df: DataFrame) -> None:
        """Write `df` only if the table is missing or empty."""
        if name not in self or self[name].isEmpty():
            self.replace(name, df)

    def _write(
        self, name: str, df: DataFrame, kept: list[str], options: Mapping | None = None
    ) -> DataFrame:
        folder = f"{self.version:08d}-{uuid4().hex[:12]}"
        path = f"{self._root}/{name}/{folder}"
        df.write.option("compression", COMPRESSION).options(**options or {}).parquet(
            path
        )
        schema = df.schema.toNullable().toDDL()
        self._tables[name] = {"schema": schema, "folders": [*kept, folder]}
        return self.spark.read.schema(schema).parquet(path)

    def manifest(self) -> str:
        return json.dumps(
            {"tables": self._tables, "progress": self.progress},
            indent=1,
            sort_keys=True,
        )


class TableStore:
    """A folder of versioned tables. Data is never deleted; see `superseded_folders` for retention.

    `catalog_prefix` is prepended to names registered in the catalog, so that several stores can share one catalog.
    If it is None, the store is not registered.
    """

    def __init__(
        self, spark: SparkSession, location: str, catalog_prefix: str | None = ""
    ):
        self.spark = spark
        self.catalog_prefix = catalog_prefix
        self.location = str(location).rstrip("/")
        self.tables_root = f"{self.location}/tables"
        self._manifests = Folder(spark, f"{self.location}/manifests")

    @classmethod
    def temporary(
        cls, spark: SparkSession, publish_to_catalog: bool = False
    ) -> "TableStore":
        """Create an empty store on shared storage for the lifetime of the Spark application.

        It is registered in the catalog, under a unique prefix, only if `publish_to_catalog` is set.
        """
        return cls(
            spark,
            create_scratch_folder(spark),
            f"scratch_{uuid4().hex[:12]}_" if publish_to_catalog else None,
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, by default the latest. Version 0 is the empty store."""
        version = self._newest_version() if version is None else version
        return Snapshot(self, version, self._manifest(version))

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a write transaction. Tables and progress are committed if the `with` block exits without an error."""
        base_version = self._newest_version()
        load = Load(self, base_version + 1, self._manifest(base_version))
        base_manifest = load.manifest()
        yield load
        if load.manifest() != base_manifest:
            self._manifests.create_text(_manifest_name(load.version), load.manifest())

    def superseded_folders(self, keep_from: int) -> list[str]:
        """List the table folders not referenced by version `keep_from` or later, for a retention job to remove."""
        latest_version = self._newest_version()
        snapshots = [
            self.snapshot(version)
            for version in range(min(keep_from, latest_version), latest_version + 1)
        ]
        referenced = {
            folder
            for snapshot in snapshots
            for name in snapshot
            for folder in snapshot.folders(name)
        }
        candidates = [
            f"{self.tables_root}/{name}/{folder}"
            for name in Folder(self.spark, self.tables_root).names()
            for folder in Folder(self.spark, f"{self.tables_root}/{name}").names()
            if int(folder.split("-")[0]) <= latest_version
        ]
        return [folder for folder in candidates if folder not in referenced]

    def _newest_version(self) -> int:
        """Find the latest version by binary search, because streaming jobs create too many manifests to list."""

        def is_uncommitted(version: int) -> bool:
            return not self._manifests.has(_manifest_name(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(self._manifests.read_text(_manifest_name(version)))
