"""Ordered-series operators that stay parallel when one series is huge.

A series is the rows of one group (say, one customer) in a total order. A
plain ``Window.partitionBy(group)`` would put a whole series into one task,
and one customer can hold a large share of all rows. These operators cut
each series into *blocks*: a block column that never decreases along the
order (a day of the timestamp, a range of ids). One streaming window pass
runs per ``(group, block)``, and an aggregate on the same partitioning
yields a one-row-per-block summary (first and last value, local counts).
Only that summary crosses block borders, through a small window per group
ordered by block, and is joined back on ``(group, block)``, the
partitioning the rows already have. The summary has as many rows per group
as there are blocks, so even the hottest group stays small there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BLK = "_blk"


def _with_block(df: DataFrame, block: Column | str) -> DataFrame:
    """``df`` with the block as ``_blk``; a column name reuses an existing column (and its partitioning)."""
    return df.withColumn(_BLK, F.col(block) if isinstance(block, str) else block)


def _local_pass(
    df: DataFrame, group: Sequence[str], order: Sequence[str], block: Column | str, value: str
) -> DataFrame:
    """Rows with their block, the local lag and the position within the block.

    Both are running frames, so the window streams through a block instead
    of buffering it.
    """
    ordered = Window.partitionBy(*group, _BLK).orderBy(*order)
    return _with_block(df, block).select(
        "*",
        F.lag(F.col(value)).over(ordered).alias("_lag"),
        F.row_number().over(ordered).alias("_pos"),
    )


def _block_links(blocks: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per block: the last value of the group's previous block and whether there is one."""
    across = Window.partitionBy(*group).orderBy(_BLK)
    return blocks.select(
        "*",
        F.lag("_block_last").over(across).alias("_prev_last"),
        F.lag(F.lit(True)).over(across).isNotNull().alias("_prev_block"),
    )


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block: Column | str,
    value: str,
    out: str,
    has_prev: str,
) -> DataFrame:
    """Add the ``value`` of the directly preceding row of the same group.

    ``out`` holds that value (which may itself be NULL) and ``has_prev`` tells
    whether a preceding row exists at all. ``order`` must be a total order
    within a group, and ``block`` (an expression, or the name of a column
    the rows are already partitioned by together with ``group``) must not
    decrease along it.
    """
    rows = _local_pass(df, group, order, block, value)
    # Grouping on (group, block) reuses the window's partitioning: no shuffle.
    last = rows.groupBy(*group, _BLK).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_block_last")
    )
    blocks = _block_links(last, group).drop("_block_last")
    first = F.col("_pos") == 1
    return rows.join(blocks, [*group, _BLK]).select(
        *df.columns,
        F.when(first, F.col("_prev_last")).otherwise(F.col("_lag")).alias(out),
        (~first | F.col("_prev_block")).alias(has_prev),
    )


def run_length_encode(
    df: DataFrame, group: Sequence[str], order: Sequence[str], block: Column | str, value: str
) -> DataFrame:
    """Collapse consecutive equal ``value`` rows of each group into runs.

    Returns ``(*group, run_no, value, run_length)``; run numbers start at 1
    with the first row of the group, and NULL equals NULL. Decoding the runs
    in ``run_no`` order restores the series.

    Runs are first formed inside each block (no shuffle beyond the block
    partitioning); the block summary decides whether a block's first run
    continues the previous block's last run and how many runs precede the
    block; only the local runs, not the rows, are then shuffled to merge the
    runs that cross block borders.
    """
    keep = [*group, *order, value] + ([block] if isinstance(block, str) else [])
    rows = _local_pass(df.select(*keep), group, order, block, value)
    local_start = (F.col("_pos") > 1) & ~F.col("_lag").eqNullSafe(F.col(value))
    ordered = Window.partitionBy(*group, _BLK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = rows.select(
        *group,
        _BLK,
        value,
        F.sum(local_start.cast("bigint")).over(ordered).alias("_local_run"),
    )
    local_runs = numbered.groupBy(*group, _BLK, "_local_run").agg(
        F.first(value).alias(value), F.count("*").alias("_len")
    )
    blocks = local_runs.groupBy(*group, _BLK).agg(
        F.max("_local_run").alias("_inner"),
        F.min_by(F.col(value), F.col("_local_run")).alias("_block_first"),
        F.max_by(F.col(value), F.col("_local_run")).alias("_block_last"),
    )
    linked = _block_links(blocks, group)
    opens = (~F.col("_prev_block") | ~F.col("_prev_last").eqNullSafe(F.col("_block_first"))).cast("bigint")
    before = Window.partitionBy(*group).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = linked.select(
        *group,
        _BLK,
        opens.alias("_opens"),
        F.coalesce(F.sum(opens + F.col("_inner")).over(before), F.lit(0)).alias("_offset"),
    )
    placed = local_runs.join(offsets, [*group, _BLK]).select(
        *group,
        value,
        "_len",
        (F.col("_offset") + F.col("_opens") + F.col("_local_run")).alias("run_no"),
    )
    return placed.groupBy(*group, "run_no").agg(F.first(value).alias(value), F.sum("_len").alias("run_length"))


def max_after_marker(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block: Column | str,
    value: str,
    marker: Column | float = 0,
    out: str = "max_after_marker",
) -> DataFrame:
    """Per group, the largest ``value`` whose directly preceding value equals ``marker``; NULL if none."""
    keep = [*group, *order, value] + ([block] if isinstance(block, str) else [])
    prev = with_previous(df.select(*keep), group, order, block, value, "_prev", "_has_prev")
    marker_col = marker if isinstance(marker, Column) else F.lit(marker)
    return prev.groupBy(*group).agg(
        F.max(F.when(F.col("_has_prev") & (F.col("_prev") == marker_col), F.col(value))).alias(out)
    )


def replace_first_max(
    df: DataFrame, group: Sequence[str], key: str, value: str, replacement: Column
) -> DataFrame:
    """Set ``value`` to ``replacement`` on the first row (lowest ``key``) holding its group's maximum.

    The target row per group comes from one aggregation of
    ``max(struct(value, -key))``, partially aggregated in every task, and is
    joined back on ``key``; no window holds a whole group.
    """
    best = df.groupBy(*group).agg(F.max(F.struct(F.col(value), (-F.col(key)).alias("_neg"))).alias("_b"))
    targets = best.select((-F.col("_b._neg")).alias(key), F.lit(True).alias("_hit")).where(
        F.col("_b").isNotNull() & F.col(f"_b.{value}").isNotNull()
    )
    joined = df.join(targets, key, "left")
    return joined.withColumn(
        value, F.when(F.col("_hit"), replacement.cast(df.schema[value].dataType)).otherwise(F.col(value))
    ).drop("_hit")
