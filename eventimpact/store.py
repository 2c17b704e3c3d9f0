"""A directory of Parquet tables with atomic multi-table commits.

Jobs never overwrite files. They write new folders and then commit one small manifest that lists
the folders of every table. If a job fails before the commit, readers see the previous manifest::

    <root>/_versions/0000000007.json
    <root>/ticker_variation/v7-<id>/part=2026-09-01/*.parquet
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import StructType

from eventimpact.errors import ConcurrentUpdateError
from eventimpact.files import Location, ManagedDirectory
from eventimpact.operators.joins import null_safe_join
from eventimpact.settings import session_defaults

log = logging.getLogger(__name__)

PARTITION_COL = "part"
SINGLE_PARTITION = "all"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSIONS_DIR = "_versions"
MAX_PARTITION_FOLDERS = 32
# Sorting price data takes over 10x its file size, so Spark's default 128 MB splits would spill.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}
# Each task writes few partitions, so one open writer per partition avoids a sort before the write.
UNSORTED_WRITES_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "10"}


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``partition`` returns the partition expression. Partitions are the unit of rewrite and must
    have low cardinality, such as months. Alternatively, ``folders_by`` writes ``column=value``
    folders for external readers; such a table is always fully overwritten. ``rows_per_file`` caps
    the rows in each output file. A table with ``merge`` is merge-on-read: changes are appended,
    and that function reduces them to one row per ``key`` on every read.
    """

    name: str
    schema: str
    partition: Callable[[], Column] | None = None
    folders_by: tuple[str, ...] = ()
    rows_per_file: int | None = None
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def file_options(self) -> dict[str, object]:
        """Parquet writer options for this table."""
        options = (
            {"maxRecordsPerFile": self.rows_per_file} if self.rows_per_file else {}
        )
        dtypes = {
            field.name: field.dataType.typeName()
            for field in StructType.fromDDL(self.schema)
        }
        if "double" in dtypes.values() and not self.folders_by:
            # Prices and volumes have high cardinality, so compression beats dictionary encoding.
            numeric_cols = [
                name for name, dtype in dtypes.items() if dtype in ("double", "long")
            ]
            options |= {
                f"parquet.enable.dictionary#{name}": False for name in numeric_cols
            }
            options |= {
                "compression": "zstd",
                "parquet.compression.codec.zstd.level": 1,
            }
        return options

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        if self.partition is None:
            return {SINGLE_PARTITION}
        partitions_df = df.select(self.partition().alias(PARTITION_COL)).distinct()
        rows = partitions_df.select(col(PARTITION_COL).cast("string")).collect()
        return {value or NULL_PARTITION for (value,) in rows}


class Snapshot:
    """A committed version of a store. A missing store or table reads as empty."""

    def __init__(self, root: Location, version: int):
        self.spark = root.spark
        self.root = root
        self.version = version
        self._manifest = {"tables": {}, "batches": {}}
        if version:
            self._manifest = json.loads(self._manifest_file(version).read_text())

    def tables(self) -> list[Table]:
        return [
            Table(name, entry["schema"])
            for name, entry in self._manifest["tables"].items()
        ]

    def has(self, table: Table) -> bool:
        return table.name in self._manifest["tables"]

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data folder paths, optionally limited to ``partitions``."""
        return [
            self._path(table, folder)
            for partition, folders in sorted(self._partitions(table).items())
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        df = self.read_unmerged(table, partitions)
        return table.merge(df).select(table.columns) if table.merge else df

    def read_unmerged(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self._read_folders(table, self.folders(table, partitions))

    def unused_folders(self) -> list[str]:
        """List table folders this version does not reference, for a retention job to remove."""
        unused = []
        for table in self.tables():
            referenced = set(self.folders(table))
            for name in (self.root / table.name).names("v*"):
                folder = self.root / f"{table.name}/{name}"
                part_dirs = {
                    f"{folder.path}/{part}"
                    for part in folder.names(f"{PARTITION_COL}=*")
                }
                in_progress = int(name[1:].split("-")[0]) > self.version
                if not in_progress and folder.path not in referenced:
                    unused += (
                        sorted(part_dirs - referenced)
                        if part_dirs & referenced
                        else [folder.path]
                    )
        return unused

    def last_batch(self, stream_name: str) -> int:
        """Return the stream's last batch ID in this version, or -1 if there is none."""
        return self._manifest["batches"].get(stream_name, -1)

    def _manifest_file(self, version: int) -> Location:
        return self.root / f"{VERSIONS_DIR}/{version:010d}.json"

    def _path(self, table: Table, folder: str) -> str:
        return f"{self.root.path}/{table.name}/{folder}"

    def _partitions(self, table: Table) -> dict[str, list[str]]:
        return self._manifest["tables"].get(table.name, {}).get("partitions", {})

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            null_array = lit(None).cast(f"array<struct<{table.schema}>>")
            return self.spark.range(0).select(inline(null_array)).limit(0)
        df = self.spark.read.schema(table.schema).parquet(*folders)
        return df.select(table.columns) if table.folders_by else df


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Reads see the transaction's own writes.

    Different tables may be written from different threads.
    """

    def __init__(self, root: Location, version: int):
        super().__init__(root, version)
        self._base = Snapshot(root, version)
        self._last_written: dict[str, list[str]] = {}
        self._made: list[ManagedDirectory] = []

    def is_new(self, table: Table) -> bool:
        """Return whether this transaction created the table."""
        return self.has(table) and not self._base.has(table)

    def changed(self, table: Table) -> set[str]:
        """Return the partitions this transaction has appended to, overwritten or cleared."""
        base = self._base._partitions(table)
        current = self._partitions(table)
        return {
            name
            for name in base.keys() | current.keys()
            if base.get(name) != current.get(name)
        }

    def replaced(self, table: Table) -> set[str]:
        """Return the partitions whose existing files this transaction has dropped."""
        base = self._base._partitions(table)
        current = self._partitions(table)
        return {name for name in base if base[name][0] not in current.get(name, ())}

    def read_new(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the files this transaction wrote: overwritten partitions and appended rows."""
        base_folders = set(self._base.folders(table))
        new_folders = [
            path for path in self.folders(table, partitions) if path not in base_folders
        ]
        return self._read_folders(table, new_folders)

    def last_written(self, table: Table) -> DataFrame:
        """Read back the rows from this transaction's latest write to the table."""
        return self._read_folders(table, self._last_written[table.name])

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the table, or only the given ``partitions``, with ``df``.

        Rows in other partitions are appended. Pass ``clustered`` to skip the shuffle when each
        task already holds few partitions.
        """
        if partitions is not None:
            self._merge_scattered(table, skipping=partitions)
        written = self._write(table, df.select(table.columns), clustered)
        self.clear(table, partitions)
        for partition, folder in written.items():
            self._partitions(table).setdefault(partition, []).append(folder)
        self._last_written[table.name] = [
            self._path(table, folder) for folder in written.values()
        ]

    def replace_with_row(self, table: Table, values: Mapping[str, object]) -> None:
        """Overwrite the table with a single row of literal values, such as job metrics."""
        fields = StructType.fromDDL(table.schema)
        row = [
            lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in fields
        ]
        self.replace(
            table, self.spark.range(1, numPartitions=1).select(row), clustered=True
        )

    def append(self, table: Table, df: DataFrame, clustered: bool = False) -> None:
        """Append ``df`` to the table as new files."""
        self.replace(table, df, partitions=(), clustered=clustered)

    def upsert(self, table: Table, df: DataFrame, keys: DataFrame) -> None:
        """Delete existing rows that match ``keys`` on all of its columns, then insert ``df``.

        Only partitions with deleted rows are rewritten.
        """
        affected = set()
        if self.folders(table):
            candidates = self.read(table, table.partitions_of(keys))
            affected = table.partitions_of(
                null_safe_join(candidates, keys, keys.columns, "left_semi")
            )
        retained = null_safe_join(
            self.read(table, affected), keys, keys.columns, "left_anti"
        )
        self.replace(table, retained.unionByName(df.select(table.columns)), affected)

    def clear(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Truncate the table, or only the given partitions. Earlier versions keep their files."""
        existing = self._partitions(table)
        dropped = existing if partitions is None else partitions
        retained = {
            name: folders for name, folders in existing.items() if name not in dropped
        }
        self._manifest["tables"][table.name] = {
            "schema": table.schema,
            "partitions": retained,
        }

    def new_folder(self, name: str) -> ManagedDirectory:
        """Allocate a new folder under ``name`` that is removed on rollback."""
        folder = ManagedDirectory(self.root / name, f"v{self.version + 1}")
        self._made.append(folder)
        return folder

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        self._manifest["batches"][stream_name] = batch_id

    def publish(self) -> None:
        if self._manifest == self._base._manifest:
            log.info("%s is up to date", self.root.path)
            return
        if not self._manifest_file(self.version + 1).create_text(
            json.dumps(self._manifest)
        ):
            self.discard()
            raise ConcurrentUpdateError(
                f"{self.root.path} changed after version {self.version}"
            )
        changed = ", ".join(
            table.name for table in self.tables() if self.changed(table)
        )
        log.info(
            "published version %d of %s: %s", self.version + 1, self.root.path, changed
        )

    def discard(self) -> None:
        for folder in self._made:
            folder.remove()

    def _merge_scattered(self, table: Table, skipping: Collection[str]) -> None:
        """Compact partitions that repeated appends have fragmented into small files."""
        fragmented = [
            name
            for name, folders in self._partitions(table).items()
            if len(folders) >= MAX_PARTITION_FOLDERS and name not in skipping
        ]
        if fragmented:
            self.replace(table, self.read(table, fragmented), fragmented)

    def _write(self, table: Table, df: DataFrame, clustered: bool) -> dict[str, str]:
        folder = self.new_folder(table.name)
        partition_cols = table.folders_by
        if table.partition is not None:
            df = df.withColumn(PARTITION_COL, table.partition())
            partition_cols = (PARTITION_COL,)
        if not clustered:
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *partition_cols)
        if table.key:
            df = df.sortWithinPartitions(*partition_cols, *table.key)
        df.write.options(**table.file_options).partitionBy(*partition_cols).parquet(
            folder.path
        )
        if table.partition is None:
            return {SINGLE_PARTITION: folder.name}
        names = folder.names(f"{PARTITION_COL}=*")
        if not names:
            folder.remove()
        return {
            name.removeprefix(f"{PARTITION_COL}="): f"{folder.name}/{name}"
            for name in names
        }


class Store:
    """Versioned tables under one root folder. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 for a new store."""
        name = (self.root / VERSIONS_DIR).last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        return Snapshot(self.root, self.version if version is None else version)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def update(self, keep_order: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit and rolls back on error.

        Pass ``keep_order`` when readers rely on the row order within a file.
        """
        txn = Transaction(self.root, self.version)
        defaults = (
            SMALL_SPLITS_CONF
            if keep_order
            else SMALL_SPLITS_CONF | UNSORTED_WRITES_CONF
        )
        try:
            with session_defaults(self.spark, defaults):
                yield txn
        except Exception:
            txn.discard()
            raise
        txn.publish()
