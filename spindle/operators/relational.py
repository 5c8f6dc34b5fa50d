"""Relational building blocks: top-k, dense top-n, group filters, ratios, set checks.

Each function is a DataFrame-to-DataFrame step written with built-in
operators, so Catalyst keeps predicates and projections next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


#: Rows that one task groups, sorts or joins at once.
ROWS_PER_PART = 250_000


def parts_for(*tables: DataFrame) -> int:
    """Parts to move the rows of ``tables`` into by a key, so that what one task holds doesn't grow with them."""
    return max(1, -(-sum(t.count() for t in tables) // ROWS_PER_PART))


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``k`` rows by ``order``; keys in ``order`` break ties.

    ``orderBy`` directly followed by ``limit`` plans as a per-partition top-k
    with one small merge (``TakeOrderedAndProject``), never a full sort.
    """
    return df.orderBy(*_cols(order)).limit(k)


def dense_top_n(df: DataFrame, value: str, n: int) -> DataFrame:
    """Every row whose ``value`` is among the ``n`` highest distinct values, all ties kept.

    The ``n`` winning values are found by a top-n over the distinct values (at
    most ``n`` rows, so their broadcast is bounded by the argument), then rows
    are kept by an equi semi join: no single-partition window over all rows.
    """
    winners = df.select(value).where(F.col(value).isNotNull()).distinct()
    winners = winners.orderBy(F.col(value).desc()).limit(n)
    return df.join(F.broadcast(winners), on=value, how="left_semi")


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int = 1
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    A ``row_number`` filter lets Spark insert a partial per-partition group
    limit before the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def left_join_count(
    parents: DataFrame, children: DataFrame, key: str, child_key: str, out: str
) -> DataFrame:
    """Parents with the number of distinct matching child keys; parents with none get 0.

    Children are counted per key before the join, so the join sees one row per
    key on each side.
    """
    counts = children.groupBy(key).agg(F.count_distinct(child_key).alias(out))
    return parents.join(counts, on=key, how="left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))


def aligned_ratio(
    num: DataFrame, den: DataFrame, key: str, num_col: str, den_col: str, out: str
) -> DataFrame:
    """``num / den`` matched on ``key``; an unmatched side or zero denominator gives NULL."""
    joined = num.join(den, on=key, how="full")
    return joined.withColumn(out, F.try_divide(F.col(num_col), F.col(den_col)))


def filter_groups(df: DataFrame, keys: Sequence[str], condition: Column, *aggs: Column) -> DataFrame:
    """All original rows of the groups whose aggregates satisfy ``condition``.

    Aggregates per key (partial aggregation map-side), filters, then joins the
    passing keys back with a semi join; no window holds a whole group.
    """
    passing = df.groupBy(*keys).agg(*aggs).where(condition).select(*keys)
    return df.join(passing, on=list(keys), how="left_semi")


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row holding the global maximum of ``value``.

    The maximum is a one-row aggregate, so broadcasting it is bounded.
    """
    top = df.agg(F.max(value).alias(value))
    return df.join(F.broadcast(top), on=value, how="left_semi")


def multiset_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, ``same``: true when both tables hold the same rows the same number of times.

    Rows are weighted +1 and -1 and summed per distinct row in one shuffle;
    NULLs group together, order is ignored.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_w")).unionByName(
        right.select(*cols, F.lit(-1).alias("_w"))
    )
    diffs = tagged.groupBy(*cols).agg(F.sum("_w").alias("_d")).where(F.col("_d") != 0)
    return diffs.agg(F.count("*").alias("_n")).select((F.col("_n") == 0).alias("same"))


def labelled_union(branches: Sequence[tuple[str, DataFrame]], label_col: str) -> DataFrame:
    """Stack branches by column name, each tagged with its label."""
    out = None
    for label, df in branches:
        tagged = df.withColumn(label_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    return out
