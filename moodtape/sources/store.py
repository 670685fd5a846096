"""Parquet table store with atomic, manifest-based commits.

Every write goes to a new folder, ``<root>/<table>/<id>``. Once all of a job's writes have
succeeded, it commits a small versioned JSON manifest to ``<root>/_manifests`` listing the folders
of each table. A job that fails before committing has no effect, a job can read the table it is
replacing, and readers never see a partial refresh. Files are never overwritten or deleted.

Only the latest manifest is read. A store supports one writing application at a time and any number of readers.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodtape.distributed.sieve import KeyBloomFilter
from moodtape.schemas import Table
from moodtape.sources.folders import Folder, parquet_writer, input_size_exceeds
from moodtape.sources.parts import (
    PARTITION_COLUMN,
    prune_partitions_by_keys,
    prune_partitions_before,
    partition_name_expr,
    parse_partition,
)
from moodtape.sources.scratch import create_small_dataframe

PARTITIONS_PER_BUCKET = 200
# Up to this input size, a shuffle costs less than the small files it prevents.
SMALL_WRITE_BYTES = 16 * 2**20

_CONCURRENT_WRITES = 8
_publish_lock = threading.Lock()


class MissingTableError(LookupError):
    """Raised when a job needs a table that has not been written yet."""


class ConflictError(RuntimeError):
    """Raised when another job modified a table while this one was writing it."""


class JobProgress(NamedTuple):
    """The position reached by a recurring job, such as a streaming query and its batch ID."""

    job: str
    position: int | str


@dataclass
class Manifest:
    """A snapshot of each table's folders, both as committed by jobs and as released to dashboards."""

    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    released: dict[str, list[str]] = field(default_factory=dict)
    steps: dict[str, int | str] = field(default_factory=dict)


class Store:
    """A collection of tables under one root folder.

    New data is hash-partitioned by symbol into ``buckets`` buckets. The default is one per
    ``PARTITIONS_PER_BUCKET`` shuffle partitions, since that setting is a proxy for data volume.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.buckets = buckets or max(
            1,
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            // PARTITIONS_PER_BUCKET,
        )
        self._version = 0

    def has(self, table: Table) -> bool:
        """Return whether a table has been written."""
        return self._folders(table, released=False) is not None

    def read(
        self,
        table: Table,
        released: bool = False,
        near: DataFrame | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read the latest committed version of a table, or the version last ``released`` to dashboards.

        ``near`` prunes to the partitions that may contain its ``symbol`` and ``date`` values; the caller
        must still filter the rows. ``since`` both prunes earlier partitions and filters out earlier rows.
        """
        folders = self._folders(table, released)
        if folders is None:
            state = "released" if released else "written"
            raise MissingTableError(
                f"{table.name} has not been {state} in {self.root.path}"
            )
        if near is not None:
            folders = prune_partitions_by_keys(folders, near)
        if since is None:
            return self.scan(table, folders)
        return self.scan(table, prune_partitions_before(folders, since)).filter(
            f"date >= DATE '{since}'"
        )

    def read_or_empty(
        self, table: Table, released: bool = False, near: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table is missing."""
        try:
            return self.read(table, released, near)
        except MissingTableError:
            return self.scan(table, [])

    def read_appended(self, table: Table, job: str) -> tuple[DataFrame, JobProgress]:
        """Return the rows appended since ``job`` last committed its progress, and the new progress to commit.

        If the table has since been replaced or compacted, all rows are returned.
        """
        manifest = self._manifest()
        folders = manifest.tables.get(table.name, [])
        last_processed = manifest.steps.get(job)
        new_folders = (
            folders[folders.index(last_processed) + 1 :]
            if last_processed in folders
            else folders
        )
        return self.scan(table, new_folders), JobProgress(
            job, folders[-1] if folders else ""
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, commit, and read it back."""
        with self.change() as change:
            return change.replace(table, df).result()

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given folders of a table with its declared schema."""
        if not folders:
            return create_small_dataframe(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(self.root / name for name in folders)
        )

    def paths(self, table: Table, released: bool = False) -> list[str]:
        """Return the paths of a table's Parquet folders, for external readers."""
        return [self.root / name for name in self._folders(table, released) or []]

    def has_reached(self, progress: JobProgress) -> bool:
        """Return whether the job has already committed this position or a later one."""
        positions = self._manifest().steps
        return (
            progress.job in positions and positions[progress.job] >= progress.position
        )

    @contextmanager
    def change(
        self, progress: JobProgress | None = None, release: bool = False
    ) -> Iterator["Change"]:
        """Open a transaction whose writes are committed atomically with ``progress`` if all of them succeed.

        With ``release``, the same commit also releases all tables to dashboard readers.
        """
        snapshot = self._manifest().tables
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            change = Change(self, snapshot, pool)
            yield change
            updated_tables = change.finish()
        with self._next_manifest() as manifest:
            for name in updated_tables:
                if manifest.tables.get(name) != snapshot.get(name):
                    raise ConflictError(f"{name} was changed by another job")
            manifest.tables.update(updated_tables)
            if release:
                manifest.released = manifest.tables
            if progress:
                manifest.steps[progress.job] = progress.position

    def release(
        self, progress: JobProgress | None = None, exclude: Iterable[Table] = ()
    ) -> None:
        """Release the current version of every table to dashboard readers, except those in ``exclude``."""
        excluded_names = {table.name for table in exclude}
        with self._next_manifest() as manifest:
            manifest.released = {
                name: folders
                for name, folders in manifest.tables.items()
                if name not in excluded_names
            }
            if progress:
                manifest.steps[progress.job] = progress.position

    def describe(self, name: str) -> Table:
        """Look up a table by name, inferring its schema and partitioning from its files."""
        folders = self._manifest().tables.get(name)
        if not folders:
            raise MissingTableError(f"{self.root.path} has no files of a table {name}")
        schema = self.spark.read.parquet(self.root / folders[0]).schema
        partition = parse_partition(folders[-1])
        return Table(
            name,
            schema.toDDL(),
            by_month=partition.month is not None,
            by_symbol=partition.buckets > 1,
        )

    def compact(self, table: Table) -> None:
        """Compact the small files left by repeated appends into larger ones. Row order is not preserved."""
        self.replace(table, self.read(table).hint("rebalance"))

    def unused_paths(self) -> list[str]:
        """Return orphaned folders that no current or released table references. Only reliable while no job is writing."""
        manifest = self._manifest()
        referenced = set().union(*manifest.tables.values(), *manifest.released.values())
        write_folders = [
            f"{table}/{name}"
            for table in manifest.tables
            for name in self.root.names(f"{table}/*")
        ]
        data_folders = (
            folder
            for write_folder in write_folders
            for folder in _list_partition_folders(self.root, write_folder)
            or [write_folder]
        )
        return [
            self.root / folder for folder in data_folders if folder not in referenced
        ]

    def _folders(self, table: Table, released: bool) -> list[str] | None:
        manifest = self._manifest()
        return (manifest.released if released else manifest.tables).get(table.name)

    def _manifest(self) -> Manifest:
        """Load the latest manifest. Versions are contiguous, so exponential search finds it without listing files."""
        version, stride = self._version, 1
        while self.root.exists(_manifest_name(version + stride)):
            version, stride = version + stride, 2 * stride
        while stride := stride // 2:
            if self.root.exists(_manifest_name(version + stride)):
                version += stride
        self._version = version
        return (
            Manifest(**json.loads(self.root.read_text(_manifest_name(version))))
            if version
            else Manifest()
        )

    @contextmanager
    def _next_manifest(self) -> Iterator[Manifest]:
        with _publish_lock:
            manifest = self._manifest()
            manifest.version += 1
            yield manifest
            self.root.create_text(
                _manifest_name(manifest.version), json.dumps(asdict(manifest))
            )


class Change:
    """The pending writes of one ``Store.change`` transaction, at most one per table.

    Writes run concurrently. Each returns a future of the rows it wrote, read back from their files,
    so that downstream steps can use them without recomputation.

    Partitioned tables are shuffled before writing to limit the number of files per partition. For large inputs
    already clustered by symbol or partition, ``in_place`` skips the shuffle and writes one file per task and partition.
    """

    def __init__(
        self, store: Store, tables: dict[str, list[str]], pool: ThreadPoolExecutor
    ):
        self._store = store
        self._before = tables
        self._pool = pool
        self._writes: dict[str, Future[DataFrame]] = {}
        self._after: dict[str, list[str]] = {}

    def replace(
        self, table: Table, df: DataFrame, in_place: bool = False
    ) -> Future[DataFrame]:
        """Overwrite the table with ``df``."""
        return self._start(
            table,
            lambda: self._write(table, self._arrange(table, df, in_place), keep=[]),
        )

    def append(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        """Append ``df``, creating the table if needed. Existing files are not modified."""
        existing_folders = self._before.get(table.name, [])
        return self._start(
            table,
            lambda: self._write(table, self._arrange(table, df), keep=existing_folders),
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        replaced: DataFrame | None = None,
        in_place: bool = False,
    ) -> Future[DataFrame]:
        """Upsert ``df`` on the table's key. ``df`` is evaluated more than once.

        If the keys that already exist are known, pass them as ``replaced`` to avoid rewriting insert-only
        partitions. If ``replaced`` has a subset of the key columns, all rows matching on those are replaced.
        """
        return self._start(
            table,
            lambda: self._merge(
                table, df, df if replaced is None else replaced, in_place
            ),
        )

    def finish(self) -> dict[str, list[str]]:
        """Wait for all writes and return the new folder list of each written table."""
        for future in self._writes.values():
            future.result()
        return self._after

    def _start(
        self, table: Table, write_fn: Callable[[], DataFrame]
    ) -> Future[DataFrame]:
        if table.name in self._writes:
            raise ValueError(f"{table.name} is already written by this change")
        self._writes[table.name] = self._pool.submit(
            inheritable_thread_target(self._store.spark)(write_fn)
        )
        return self._writes[table.name]

    def _merge(
        self, table: Table, df: DataFrame, replaced: DataFrame, in_place: bool
    ) -> DataFrame:
        existing_folders = self._before.get(table.name, [])
        join_keys = [name for name in table.key if name in replaced.columns]
        affected_folders = prune_partitions_by_keys(
            existing_folders, replaced.select(join_keys)
        )
        existing_df = self._store.scan(table, affected_folders)
        if input_size_exceeds(existing_df, SMALL_WRITE_BYTES) or (
            in_place and input_size_exceeds(df, SMALL_WRITE_BYTES)
        ):
            # Most rows in a rewritten partition are unchanged; the Bloom filter lets them bypass the shuffle.
            candidate_df, unchanged_df = KeyBloomFilter(replaced, join_keys).split(
                existing_df
            )
            false_positives_df = self._arrange(
                table, candidate_df.join(replaced, join_keys, "left_anti")
            )
            merged_df = unchanged_df.unionByName(false_positives_df).unionByName(
                self._arrange(table, df, in_place)
            )
        else:
            merged_df = self._arrange(
                table,
                existing_df.join(replaced, join_keys, "left_anti").unionByName(
                    df.select(existing_df.columns)
                ),
            )
        return self._write(
            table,
            merged_df,
            keep=[
                folder for folder in existing_folders if folder not in affected_folders
            ],
        )

    def _arrange(
        self, table: Table, df: DataFrame, in_place: bool = False
    ) -> DataFrame:
        """Select and cast ``df`` to the table's schema, then rebalance it by partition if needed."""
        schema = StructType.fromDDL(table.schema)
        df = df.selectExpr(
            *(f"CAST({c.name} AS {c.dataType.simpleString()})" for c in schema)
        )
        partition_expr = partition_name_expr(table, self._store.buckets)
        if partition_expr is None or (
            in_place and input_size_exceeds(df, SMALL_WRITE_BYTES)
        ):
            return df
        return (
            df.withColumn(PARTITION_COLUMN, partition_expr)
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )

    def _write(self, table: Table, df: DataFrame, keep: list[str]) -> DataFrame:
        root = self._store.root
        folder = f"{table.name}/{uuid.uuid4().hex}"
        partition_expr = partition_name_expr(table, self._store.buckets)
        if partition_expr is not None:
            # Sort within partitions so that Parquet min/max statistics enable data skipping.
            sorted_df = df.withColumn(
                PARTITION_COLUMN, partition_expr
            ).sortWithinPartitions(PARTITION_COLUMN, *table.key)
            parquet_writer(sorted_df).partitionBy(PARTITION_COLUMN).save(root / folder)
            new_folders = _list_partition_folders(root, folder)
        else:
            parquet_writer(df).save(root / folder)
            new_folders = [folder]
        self._after[table.name] = keep + new_folders
        return self._store.scan(table, new_folders)


def _list_partition_folders(root: Folder, folder: str) -> list[str]:
    return [f"{folder}/{partition}" for partition in root.names(f"{folder}/*=*")]


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}.json"
