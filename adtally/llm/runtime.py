"""Helpers for running Python on Arrow batches with bounded memory, and large jobs with bounded disk usage."""

from __future__ import annotations

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from adtally.session import overridden
from adtally.sources.files import TemporaryFolder
from adtally.sources.scratch import get_checkpoint_dir, materialize_result

Columns = Mapping[str, Any]

# Processing a text batch takes about 20x its size in memory, so Spark's default of 64 MB is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

# By default, Spark keeps the shuffle files of completed steps until garbage collection runs.
LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch. It may yield any number of batches, each a dict of columns."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for batch in filter(len, batches):
                for columns in func(batch):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group of ``rows`` to a dict of columns with ``func``. The caller must ensure that groups are small."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    return rows.groupBy(key).applyInArrow(run, schema)


def stream_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each group's batches through ``func``, which yields dicts of columns. Groups need not fit in memory."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(group):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.groupBy(key).applyInArrow(run, schema)


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of SQL type ``return_type`` that calls ``func`` on the arrays of each batch."""
    prepare_workers(spark)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with returning_memory():
            for columns in batches:
                # Spark does not wrap a single input column in a tuple.
                yield func(*columns) if isinstance(columns, tuple) else func(columns)

    return arrow_udf(run, return_type)


def make_row_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of SQL type ``return_type`` that calls ``func`` on the values of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    return make_batch_udf(spark, run, return_type)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed memory to the operating system when the context exits.

    Python workers are reused across tasks. Without this, the Arrow and libc allocators would each
    retain the peak memory of any earlier task for the rest of the job.
    """
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)


def run_with_disk_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job, deleting shuffle files after each checkpointed step and keeping only the result on disk."""
    with overridden(spark, LOW_DISK_SETTINGS):
        return materialize_result(spark, compute)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit the Arrow batch size unless the session already sets it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    _ship_package(spark)


@lru_cache(maxsize=16)
def _ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors.

    The archive stays in the shared directory until the application ends, for executors that start later.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files("adtally"), "adtally"):
            archive.writestr(name, source)
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    path = f"{temp_dir.path}/package-{uuid.uuid4().hex}.zip"
    temp_dir.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
