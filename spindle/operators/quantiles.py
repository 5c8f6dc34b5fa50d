"""Exact per-group percentiles for continuous values at any scale.

``F.percentile`` keeps one counter per distinct value of a group in a single
task, which is fine for ages or minutes but not for continuous measures
where nearly every value is distinct. Here the values are range-partitioned
and sorted on ``(group, value)``, so even a group holding most rows is
spread over many tasks. A small table of per-partition counts tells where the
rows stand that a percentile needs, and only these are picked. Percentiles interpolate
linearly between the values at ranks ``floor(p(n-1))`` and
``ceil(p(n-1))``, counted from 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.session import ensure_checkpoint_dir, new_work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """``(*group, n, *names)``: the exact percentile ``probs[i]`` of ``value`` per group as ``names[i]``.

    NULL values are ignored; groups with no value are absent. The sorted
    values are checkpointed once, so counts and picks see the same places.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ordered = (
        vals.repartitionByRange(parts, *group, "_v")
        .sortWithinPartitions(*group, "_v")
        .select(*group, "_v", F.monotonically_increasing_id().alias("_at"))
        .checkpoint()
    )
    # A run is the part of a group in one partition: its first place and its length.
    part = F.shiftright("_at", _ROW_BITS).alias("_part")
    runs = ordered.groupBy(*group, part).agg(F.count("*").alias("_c"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns(
        {"_offset": F.coalesce(F.sum("_c").over(before), F.lit(0)), "n": F.sum("_c").over(Window.partitionBy(*group))}
    )
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = [F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), rank(x).alias("rank"))
             for i, x in enumerate(places) for side, rank in (("low", F.floor), ("high", F.ceil))]
    wanted = (
        runs.withColumn("_w", F.explode(F.array(*ranks)))
        .where((F.col("_w.rank") >= F.col("_offset")) & (F.col("_w.rank") < F.col("_offset") + F.col("_c")))
        .select(*group, "n", "_w.i", "_w.side", (F.col("_first") + F.col("_w.rank") - F.col("_offset")).alias("_at"))
    )
    # Two rows per group and percentile. Once written their size is known, so the
    # planner sends them to the sorted values if they are few, and these stay put.
    path = new_work_dir(spark, "percentile-places")
    wanted.write.parquet(path)
    picked = ordered.select("_at", "_v").join(spark.read.parquet(path), "_at")

    def at(i: int, side: str) -> Column:
        return F.max(F.when((F.col("i") == i) & (F.col("side") == side), F.col("_v")))

    return picked.groupBy(*group, "n").agg(
        *[(at(i, "low") + (x - F.floor(x)) * (at(i, "high") - at(i, "low"))).alias(name) for i, (x, name) in enumerate(zip(places, names))]
    )
