"""Parquet tables with atomic multi-table commits, so a job can resume safely after a restart.

Spark writes all data, always into new folders. A commit is one small JSON manifest that lists the
folders which make up each table, so uncommitted writes are invisible to readers::

    <store>/<table>/write=<id>/[<column>=<value>/...]part-*.parquet
    <store>/_commits/<version>.json

Nothing is deleted; ``Store.unused_folders`` lists the folders that can be cleaned up. A store
supports one writer process at a time and any number of readers.
"""

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, regexp_extract, row_number
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from revloom.functions.expressions import ColumnOrName
from revloom.sources.arrivals import UNLIMITED_FILE_AGE
from revloom.sources.folders import Folder
from revloom.sources.skipping import RangePredicate, build_pruning_predicate

# A table's latest writes are merged before it exceeds these limits, to bound read amplification.
MAX_PENDING_UPSERTS = 32
MAX_APPENDS = 32

# Data skipping works per Parquet page, so sorted tables use small pages.
ROWS_PER_SORTED_PAGE = 1_000

# Metadata columns of an upserted row: the pending upsert's sequence number and a tombstone flag.
_UPSERT_FIELDS = (
    StructField("_upsert_no", IntegerType()),
    StructField("_deleted", BooleanType()),
)


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, upsert key, partition columns and sort column."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the DDL."""
        return StructType.fromDDL(self.ddl)

    def columns(self) -> list[Column]:
        """Return select expressions that conform a DataFrame to the table's schema."""
        return [col(column.name).cast(column.dataType) for column in self.schema]


@dataclass(frozen=True)
class TableManifest:
    """A table's base data folders and pending upsert folders, oldest first."""

    rows: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Manifest:
    """Commit metadata: each table's manifest and each stream's last committed micro-batch ID."""

    version: int = 0
    tables: dict[str, TableManifest] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        """Parse a manifest from the JSON text of a commit file."""
        data = json.loads(text)
        tables = {
            name: TableManifest(**entry) for name, entry in data["tables"].items()
        }
        return cls(data["version"], tables, data["batches"])


class Store:
    """The tables of one job, stored under a single root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._lock = threading.RLock()
        self._latest = Manifest()

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit; the result is empty if it was never written."""
        return _TableFiles(self, table).read(
            self.manifest().tables.get(table.name, TableManifest())
        )

    def read_near(
        self,
        table: Table,
        probe_df: DataFrame,
        probe_column: ColumnOrName | None = None,
        range_predicate: RangePredicate | None = None,
    ) -> DataFrame:
        """Read a sorted table, pruned by ``build_pruning_predicate`` to the ranges of ``probe_df``.

        ``probe_column`` and ``range_predicate`` default to the table's sort column. If the predicate
        matches a row, it must also match the row's later versions, as any predicate on the key does.
        """
        manifest = self.manifest().tables.get(table.name)
        sort_key = col(table.sort_by)
        if manifest is None:
            return self.read(table)
        predicate = build_pruning_predicate(
            probe_df,
            sort_key if probe_column is None else probe_column,
            range_predicate or sort_key.between,
        )
        return _TableFiles(self, table, predicate).read(manifest)

    def replay(self, table: Table) -> DataFrame:
        """Read a write-once table as a stream whose first micro-batch contains all rows."""
        (folder,) = self.manifest().tables[table.name].rows
        reader = self.spark.readStream.schema(table.schema)
        return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
            f"{self.path}/{table.name}/{folder}"
        )

    def create(self, table: Table, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if table.name not in self.manifest().tables:
            with self.commit() as commit:
                commit.replace(table, df)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage writes and publish them atomically if the block exits without an error."""
        start = self.manifest()
        pending = Commit(self, start)
        yield pending
        with self._lock:
            current = self.manifest()
            if any(
                current.tables.get(name) != start.tables.get(name)
                for name in pending.tables
            ):
                raise RuntimeError(
                    f"another writer changed {self.path} during this commit"
                )
            updated = Manifest(
                current.version + 1,
                current.tables | pending.tables,
                current.batches | pending.batches,
            )
            self._commits.publish_text(
                _format_commit_file_name(updated.version), json.dumps(asdict(updated))
            )
            self._latest = updated

    def manifest(self) -> Manifest:
        """Return the manifest of the latest commit."""
        with self._lock:
            # Versions are contiguous, so exponential search finds the latest without a full listing.
            version, step = self._latest.version, 1
            while step:
                if self._commits.contains(_format_commit_file_name(version + step)):
                    version, step = version + step, step * 2
                else:
                    step //= 2
            if version > self._latest.version:
                self._latest = Manifest.from_json(
                    self._commits.read_text(_format_commit_file_name(version))
                )
            return self._latest

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and orphaned write folders, safe to delete while no job uses the store."""
        manifest = self.manifest().tables.get(table.name, TableManifest())
        referenced = {
            folder.split("/")[0] for folder in manifest.rows + manifest.upserts
        }
        root = _TableFiles(self, table).root
        return [
            f"{root.path}/{name}" for name in root.names() if name not in referenced
        ]


class Commit:
    """The staged writes of one commit, invisible to reads through the store until published."""

    def __init__(self, store: Store, start: Manifest):
        self._store = store
        self._start = start
        self.tables: dict[str, TableManifest] = {}
        self.batches: dict[str, int] = {}

    def read(self, table: Table) -> DataFrame:
        """Read the table, including the writes staged so far in this commit."""
        return _TableFiles(self._store, table).read(self._contents(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        df = _rebalance_for_write(df, table) if table.sort_by else df
        self.tables[table.name] = TableManifest(
            _TableFiles(self._store, table).write_rows(df)
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table that has no key."""
        if table.key:
            raise ValueError(f"{table.name} has a key; upsert into it")
        if len(_group_folders_by_write(self._contents(table).rows)) >= MAX_APPENDS:
            self._merge_appends(table)
        new_folders = _TableFiles(self._store, table).write_rows(df)
        self.tables[table.name] = TableManifest(
            self._contents(table).rows + new_folders
        )

    def upsert(
        self, table: Table, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows with a matching key, or deleting them if ``deleted``.

        Keys in ``df`` must be unique and non-null. This is merge-on-read: only ``df`` is written,
        existing files are untouched, and reads apply the changes until the next compaction.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert on")
        if len(self._contents(table).upserts) >= MAX_PENDING_UPSERTS:
            self._merge_upserts(table)
        manifest = self._contents(table)
        deleted = lit(False) if deleted is None else deleted
        new_folder = _TableFiles(self._store, table).write_upsert(
            df, len(manifest.upserts), deleted
        )
        self.tables[table.name] = TableManifest(
            manifest.rows, [*manifest.upserts, new_folder]
        )

    def compact(self, table: Table, everything: bool = False) -> None:
        """Merge pending upserts into the base data, rewriting only partitions with superseded rows.

        With ``everything`` the whole table is rewritten, which also compacts small appends.
        """
        manifest = self._contents(table)
        files = _TableFiles(self._store, table)
        if manifest.upserts or everything:
            affected = (
                manifest.rows if everything else files.overridden_folders(manifest)
            )
            df = files.read(TableManifest(affected, manifest.upserts))
            rewritten = files.write_rows(_rebalance_for_write(df, table))
            self.tables[table.name] = TableManifest(
                sorted(set(manifest.rows) - set(affected)) + rewritten
            )

    def _merge_appends(self, table: Table) -> None:
        files = _TableFiles(self._store, table)
        writes = _group_folders_by_write(self._contents(table).rows)
        merge_start = files.first_worth_merging(writes)
        df = _rebalance_for_write(
            files.read(TableManifest(sum(writes[merge_start:], []))), table
        )
        self.tables[table.name] = TableManifest(
            sum(writes[:merge_start], []) + files.write_rows(df)
        )

    def _merge_upserts(self, table: Table) -> None:
        manifest = self._contents(table)
        files = _TableFiles(self._store, table)
        merge_start = (
            files.first_worth_merging(
                [manifest.rows, *_group_folders_by_write(manifest.upserts)]
            )
            - 1
        )
        if merge_start < 0:
            self.compact(table)
        else:
            changes = _rebalance_for_write(
                files.latest_changes(manifest.upserts[merge_start:]), table
            )
            merged = files.write_upsert(changes, merge_start, col("_deleted"))
            self.tables[table.name] = TableManifest(
                manifest.rows, [*manifest.upserts[:merge_start], merged]
            )

    def _contents(self, table: Table) -> TableManifest:
        return (self._start.tables | self.tables).get(table.name, TableManifest())


class _TableFiles:
    """Reads and writes the folders of one table. Scans are filtered by ``predicate``, if given."""

    def __init__(self, store: Store, table: Table, predicate: Column | None = None):
        self._spark = store.spark
        self._table = table
        self._wanted = predicate
        self.root = Folder(store.spark, f"{store.path}/{table.name}")

    def read(self, manifest: TableManifest) -> DataFrame:
        columns = self._table.schema.names
        key = list(self._table.key)
        if not manifest.upserts:
            return self._scan(manifest.rows).select(columns)
        upserted = (
            self.latest_changes(manifest.upserts)
            .filter(~col("_deleted"))
            .select(columns)
        )
        if not manifest.rows:
            return upserted
        # Both sides are plain scans, so adaptive query execution can split a skewed join key.
        unchanged = self._scan(manifest.rows).join(
            self._scan(manifest.upserts), key, "left_anti"
        )
        return unchanged.select(columns).unionByName(upserted)

    def latest_changes(self, upserts: list[str]) -> DataFrame:
        """Return the latest row for each key in the given upserts, including tombstones."""
        changes = self._scan(upserts, *_UPSERT_FIELDS)
        if len(upserts) == 1:
            return changes
        window = Window.partitionBy(*self._table.key).orderBy(desc("_upsert_no"))
        return changes.withColumn("_age", row_number().over(window)).filter("_age = 1")

    def first_worth_merging(self, writes: list[list[str]]) -> int:
        """Return the index of the oldest write no larger than all later writes combined.

        Merging from there limits write amplification. Falls back to the second-to-last write.
        """
        sizes = [sum(map(self.root.n_bytes, folders)) for folders in writes]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        return next(candidates, len(writes) - 2)

    def write_rows(self, df: DataFrame) -> list[str]:
        """Write ``df`` as base data and return the leaf folders written."""
        partition_columns, folders = self._table.partition_by, [
            _generate_write_folder_name()
        ]
        writer = self._writer(df).partitionBy(*partition_columns)
        writer.parquet(f"{self.root.path}/{folders[0]}")
        for column in partition_columns:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self.root.names(parent)
                if name.startswith(f"{column}=")
            ]
        return folders

    def write_upsert(self, df: DataFrame, upsert_no: int, deleted: Column) -> str:
        folder = _generate_write_folder_name()
        metadata_columns = [
            lit(upsert_no).alias("_upsert_no"),
            deleted.alias("_deleted"),
        ]
        self._writer(df, *metadata_columns).parquet(f"{self.root.path}/{folder}")
        return folder

    def overridden_folders(self, manifest: TableManifest) -> list[str]:
        """Return the base data folders containing a row that an upsert replaces or deletes."""
        if not manifest.rows:
            return []
        key = list(self._table.key)
        folder = regexp_extract("_metadata.file_path", r".*/(write=.*)/[^/]*$", 1)
        base_keys = self._scan(manifest.rows).select(*key, folder.alias("_folder"))
        matched = base_keys.join(self._scan(manifest.upserts), key, "left_semi").select(
            "_folder"
        )
        return sorted(unquote(name) for (name,) in matched.distinct().collect())

    def _writer(self, df: DataFrame, *more: Column) -> DataFrameWriter:
        df = df.select(*self._table.columns(), *more)
        if self._table.sort_by is None:
            return df.write
        sorted_df = df.sortWithinPartitions(
            *self._table.partition_by, self._table.sort_by
        )
        return sorted_df.write.option(
            "parquet.page.row.count.limit", ROWS_PER_SORTED_PAGE
        )

    def _scan(self, folders: list[str], *more: StructField) -> DataFrame:
        schema = StructType([*self._table.schema, *more])
        if not folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self._spark.range(0).select(null_columns).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self.root.path)
        df = reader.parquet(*(f"{self.root.path}/{name}" for name in folders))
        return df if self._wanted is None else df.filter(self._wanted)


def _rebalance_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition to avoid small files; Spark splits a partition that is too large for one task."""
    if table.sort_by:
        return df.repartitionByRange(*table.partition_by, table.sort_by)
    return df.hint("rebalance", *table.partition_by)


def _group_folders_by_write(folders: list[str]) -> list[list[str]]:
    return [
        list(group)
        for _, group in groupby(folders, lambda folder: folder.split("/")[0])
    ]


def _generate_write_folder_name() -> str:
    return f"write=w{uuid.uuid4().hex}"


def _format_commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
