"""Reassembly of CSV records with line breaks in quoted values, without scanning each file sequentially.

Whether a line ends inside quotes depends only on its content and whether it started inside quotes. Each line
therefore preserves, toggles or resets the quote state, so running totals can compute every line's state in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from adtally.operators.skew import RunningTotals, apply_by_group_size, skew_aware_join
from adtally.sources.scratch import stash

# Standalone lines use the lenient field pattern; continuation lines must match the strict one.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_STRICT_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^,"]*+)'

_LINE_ORDER_COLUMNS = ["_block", "_line"]


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge lines into one ``value`` per CSV record, preserving ``_path``, ``_block`` and line order.

    A line with a quote that is never properly closed is not merged. It remains a single malformed
    line, and subsequent lines are read as usual.
    """
    line = col("value")
    continuation = concat(lit('"'), "value")
    line_metadata = {
        "_line": monotonically_increasing_id(),
        "opens": line.rlike(rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'),
        "continues": continuation.rlike(
            rf'\A(?:{_STRICT_FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'
        ),
        "closes": continuation.rlike(
            rf"\A(?:{_STRICT_FIELD_PATTERN},)*+{_STRICT_FIELD_PATTERN}\r?\z"
        ),
    }
    numbered_lines = stash(
        apply_by_group_size(
            stash(lines.withColumns(line_metadata)), ["_path"], _number_records
        )
    )
    complete_records = numbered_lines.filter("ends").select(
        "_path", "record", lit(True).alias("finished")
    )
    return (
        skew_aware_join(numbered_lines, complete_records, ["_path", "record"], "left")
        .groupBy("_path", "record", when(isnull("finished"), col("_line")))
        .agg(
            sort_array(collect_list(struct(*_LINE_ORDER_COLUMNS, "value"))).alias(
                "lines"
            )
        )
        .selectExpr(
            "_path",
            "lines[0]._block AS _block",
            "lines[0]._line AS _line",
            "lines.value",
        )
        .repartition("_path", "_block")
        .sortWithinPartitions("_path", *_LINE_ORDER_COLUMNS)
        .select(
            "_path",
            "_block",
            regexp_replace(array_join("value", "\n"), r"\r\z", "").alias("value"),
        )
    )


def _number_records(lines: DataFrame, running_totals: RunningTotals) -> DataFrame:
    """Assign each line a ``record`` number and an ``ends`` flag that is true if it ends outside quotes."""
    stays_quoted_expr = "(continues OR (opens AND NOT closes))"
    lines = running_totals(
        lines,
        ["_path"],
        _LINE_ORDER_COLUMNS,
        {"fixes": expr(f"int(opens = {stays_quoted_expr})")},
    )
    lines = running_totals(
        lines, ["_path", "fixes"], _LINE_ORDER_COLUMNS, {"flips": expr("int(opens)")}
    )
    lines = lines.withColumn("ends", expr("flips % 2 = 0"))
    # A line that is not a valid continuation starts a new record, regardless of the previous quote state.
    lines = running_totals(
        lines,
        ["_path"],
        _LINE_ORDER_COLUMNS,
        {"edges": expr("int(ends) + int(NOT continues AND NOT closes)")},
    )
    return lines.selectExpr(
        "_path", *_LINE_ORDER_COLUMNS, "value", "ends", "edges - int(ends) AS record"
    )
