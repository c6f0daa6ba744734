"""Materialize intermediate tables in the cluster's shared folder, where they survive executor loss."""

import contextlib
import functools
import tempfile
import threading
import uuid
import weakref
from collections import Counter
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from panelspark.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write."
        )
    return f"file:{tempfile.gettempdir()}"


@functools.cache
def _create_run_folder(parent: str) -> str:
    """Create a scratch folder for this process that is deleted when the application exits."""
    folder = Folder(SparkSession.active(), f"{parent}/panelspark-{uuid.uuid4().hex}")
    folder.create()
    folder.remove_at_exit()
    return folder.uri


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that is valid for the lifetime of the application."""
    return f"{_create_run_folder(shared_folder(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns, whose values rarely repeat."""
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.format("parquet").options(**options)


@contextlib.contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block, unless the session already configures it.

    Shuffle files otherwise remain until JVM garbage collection, so a multi-step job would need disk for all of them.
    """
    with _active_writes_lock:
        manages_setting = (
            spark in _active_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        with _active_writes_lock:
            if manages_setting and _active_writes[spark] > 1:
                _active_writes[spark] -= 1
            elif manages_setting:
                del _active_writes[spark]
                spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, so that it is computed only once.

    This truncates the lineage, enables column pruning in later passes, and gives the optimizer the actual size, so
    that it broadcasts the DataFrame only if it is small. An already materialized DataFrame is returned unchanged.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    path = scratch_path(spark, label)
    if (scratch_folders := _scoped_folders.get()) is not None:
        scratch_folders.append(Folder(spark, path))
    with shuffle_cleanup(spark):
        parquet_writer(df).save(path)
    _materialized.add(materialized_df := spark.read.schema(df.schema).parquet(path))
    return materialized_df


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created inside the block or decorated function.

    Use this for steps that write their results to stores, so a long-running application doesn't fill the shared folder.
    """
    scratch_folders: list[Folder] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()
