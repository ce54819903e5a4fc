"""Deterministic, bounded-size sampling for model fitting, independent of input partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sample_by_hash(
    rows: DataFrame, hash_col: Column, size: int, total_rows: int
) -> DataFrame:
    """Return the ``size`` rows with the lowest ``hash_col``, which must be a 64-bit hash.

    ``total_rows`` is the approximate input count, used to prefilter to a small multiple of ``size``.
    Otherwise every task would send its own lowest ``size`` rows to a single task.
    """
    fraction = (2 * size + 100) / max(total_rows, 1)
    return (
        rows.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col, *rows.columns)
        .limit(size)
    )
