"""Ranking, row numbering and joins that stay parallel under data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from adtally.session import shuffle_partitions, small_enough_to_broadcast
from adtally.sources.scratch import stash

SortOrder = Sequence[Column | str]
RunningTotals = Callable[
    [DataFrame, Sequence[str], SortOrder, Mapping[str, Column]], DataFrame
]

# A group is split only if its hash bucket exceeds both this row count and this multiple of the mean bucket size.
HOT_GROUP_ROWS = 20_000
HOT_BUCKET_FACTOR = 4
MIN_HASH_BUCKETS = 256
MAX_BROADCAST_BYTES = 64 << 20

# A bitmap filter has at most half a million rows. With a million keys, its false positive rate is 3%.
SIEVE_BITS = 1 << 25


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits each group
    to ``n`` rows before the shuffle, so a hot group shuffles only ``n`` rows per input task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= n)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return top_n_per_group(rows, keys, order, 1).drop("position")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that fans out rows.

    AQE would otherwise coalesce partitions based on their current size, leaving too few tasks for that step.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table aggregated by the join key.

    The lookup table is broadcast if all of its inputs are small. Otherwise it is rebalanced, because
    AQE can only split a skewed partition if both join sides come directly from a shuffle.
    """
    return rows.join(
        (
            broadcast(lookup)
            if small_enough_to_broadcast(lookup)
            else lookup.hint("rebalance")
        ),
        on,
        how,
    )


def salted_lookup(
    events: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    unique: str,
    measure: DataFrame | None = None,
) -> DataFrame:
    """Join event-level rows like ``skew_aware_join``, salting hot keys with a hash of the ``unique`` column.

    Spark detects skew by compressed size, so it misses keys with millions of near-identical events.
    Unless ``lookup`` can be broadcast, hot keys are therefore detected up front and only their lookup
    rows are replicated. Pass ``measure`` to count keys in a cheaper DataFrame with the same keys.
    """
    if small_enough_to_broadcast(lookup):
        return events.join(broadcast(lookup), key, how)
    key_type = events.schema[key].dataType.simpleString()
    lookup = lookup.withColumn(key, col(key).cast(key_type))
    num_salts = _estimate_split_count(events if measure is None else measure, [key])
    if num_salts is None:
        return skew_aware_join(events, lookup, key, how)
    salted = events.withColumn("_salt", pmod(F.hash(unique), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def build_bitmap_filter(hashes: DataFrame) -> DataFrame:
    """Build a bounded-size bitmap for ``split_by_bitmap_filters`` from one column of ``xxhash64`` key hashes."""
    bits = hashes.toDF("hash").selectExpr(f"pmod(hash, {SIEVE_BITS:d}) AS bit")
    return bits.groupBy(expr("bit div 64 AS _word")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS _bits")
    )


def split_by_bitmap_filters(
    rows: DataFrame, filters: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into possible matches of any column's filter and definite non-matches.

    Only possible matches need an exact join. A saturated filter adds false positives, never false negatives.
    """
    rows = rows.withColumn("_passes", lit(False))
    for key, bitmap in filters.items():
        bit = f"pmod(xxhash64(`{key}`), {SIEVE_BITS:d})"
        rows = (
            rows.withColumn("_word", expr(f"{bit} div 64"))
            .join(broadcast(bitmap), "_word", "left")
            .withColumn(
                "_passes",
                expr(f"_passes OR bit_get(coalesce(_bits, 0L), int({bit} % 64)) = 1"),
            )
            .drop("_word", "_bits")
        )
    return rows.where("_passes").drop("_passes"), rows.where("NOT _passes").drop(
        "_passes"
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``amounts``."""
    return apply_by_group_size(
        rows, keys, lambda df, totals_fn: totals_fn(df, keys, order, amounts)
    )


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform_fn: Callable[[DataFrame, RunningTotals], DataFrame],
    measure: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform_fn`` to regular and hot groups separately, each with the appropriate running total function."""
    regular, hot = split_hot_groups(rows, keys, measure)
    result = transform_fn(regular, window_totals)
    return (
        result if hot is None else result.unionByName(transform_fn(hot, sliced_totals))
    )


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], measure: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups too large for one task (None if there are none).

    Pass ``measure`` to count group sizes in a cheaper DataFrame with the same keys.
    """
    num_splits = _estimate_split_count(rows if measure is None else measure, keys)
    return (
        (rows, None)
        if num_splits is None
        else (rows.where(num_splits == 1), rows.where(num_splits > 1))
    )


def window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals with a single shuffle, processing each group in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )


def sliced_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals for groups of any size.

    Rows are range-partitioned into even slices. Totals are computed within each slice and then offset
    by the sum of the group's preceding slices.
    """
    partitioned = stash(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys, "_slice")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            join_key.alias("_group_slice"),
            struct(
                *[
                    zeroifnull(F.sum(name).over(preceding)).alias(name)
                    for name in amounts
                ]
            ).alias("_carried"),
        )
    )
    joined = partitioned.withColumn("_group_slice", join_key).join(
        offsets, "_group_slice"
    )
    return (
        window_totals(joined, ["_group_slice"], order, amounts)
        .withColumns({name: col(name) + col("_carried")[name] for name in amounts})
        .drop("_group_slice", "_slice", "_carried")
    )


def with_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number following a total ``order``, without moving all rows to a single partition."""
    ordered = rows.orderBy(*order).withColumn("_range", spark_partition_id())
    return number_presorted_rows(ordered, ["_range"], output_col).drop("_range")


def number_presorted_rows(
    rows: DataFrame,
    run_cols: Sequence[str],
    output_col: str,
    restart_for: str | None = None,
    headed: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number to rows that arrive in sorted runs, such as file splits.

    ``run_cols`` identify and order the runs; each run's rows must be contiguous within one task.
    Only one summary row per run is collected, so driver state is no larger than Spark's own task
    list. Numbering restarts for each value of the ``restart_for`` column. Runs matching the
    ``headed`` condition begin with a header row, which is dropped and not counted.
    """
    run_cols = [restart_for, *run_cols] if restart_for else list(run_cols)
    num_headers = lit(0) if headed is None else headed.cast("int")
    indexed = stash(rows.withColumn(output_col, monotonically_increasing_id()))
    runs = indexed.groupBy(*run_cols).agg(
        (count("*") - num_headers).alias("_rows"),
        (F.min(output_col) + num_headers).alias("_first"),
    )
    runs = runs.toArrow().sort_by([(column, "ascending") for column in run_cols])
    runs_pdf = runs.to_pandas()
    cumulative_rows = (
        runs_pdf.groupby(restart_for)["_rows"].cumsum()
        if restart_for
        else runs_pdf["_rows"].cumsum()
    )
    offset_array = pa.array(
        cumulative_rows - runs_pdf["_rows"] - runs_pdf["_first"] + 1, pa.int64()
    )
    offsets = rows.sparkSession.createDataFrame(
        runs.append_column("_shift", offset_array)
    )
    if runs.nbytes <= MAX_BROADCAST_BYTES:
        offsets = broadcast(offsets)
    return (
        indexed.join(offsets, run_cols)
        .where(col(output_col) >= col("_first"))
        .select(*rows.columns, (col(output_col) + col("_shift")).alias(output_col))
    )


def _estimate_split_count(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of task-sized splits needed for each row's group, or None if no group is hot.

    Rows are counted per hash bucket rather than per group, which keeps the shuffle minimal. A small
    group that collides with a hot one is also treated as hot, which is harmless.
    """
    num_buckets = max(
        MIN_HASH_BUCKETS, HOT_BUCKET_FACTOR * shuffle_partitions(rows.sparkSession)
    )
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    max_rows = max(
        HOT_GROUP_ROWS, HOT_BUCKET_FACTOR * sum(bucket_counts.values()) / num_buckets
    )
    splits = [
        math.ceil(bucket_counts.get(bucket_id, 1) / max_rows)
        for bucket_id in range(num_buckets)
    ]
    # Passing the list as a string takes one call to Spark instead of one per bucket; it is parsed only once.
    return (
        split(lit(",".join(map(str, splits))), ",").cast("array<int>")[bucket]
        if max(splits) > 1
        else None
    )
