"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared ``spark.checkpoint.dir`` directory, in an application-specific
subdirectory that is deleted when the job or the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from adtally.session import parquet_codec
from adtally.sources.files import TemporaryFolder

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch directory."""
    return _current_folder(spark).subfolder(prefix)[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Intended for jobs that write all their results to permanent storage."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in scratch space and read them back.

    This truncates the lineage, so the rows are computed once and stay the same if executors are lost.
    Unlike a checkpoint, the result supports column pruning and has accurate size statistics for join planning.
    """
    return _materialize_in(_current_folder(rows.sparkSession), rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    outer_folder = _current_folder(spark)
    with scratch_scope(spark):
        return _materialize_in(outer_folder, compute())


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of materialized DataFrames, which must not be read again. Others are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _materialize_in(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    path, cleanup = folder.subfolder("rows")
    rows.write.parquet(path, compression=parquet_codec(rows.sparkSession))
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized] = cleanup
    return materialized


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _application_folder(spark, get_checkpoint_dir(spark))


@lru_cache(maxsize=16)
def _application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
