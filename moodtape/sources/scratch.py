"""Store intermediate data in the cluster's shared checkpoint directory, where it survives executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.sources.folders import TemporaryFolder, parquet_writer

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Configuring it is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not root and not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="moodtape-"))
    return root or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a temporary folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"moodtape-{purpose}")
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for truncated lineage, column pruning and accurate size stats."""
    path = create_scratch_folder(rows.sparkSession, "rows") / "data"
    parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and the sort order within partitions."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and can read it without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
