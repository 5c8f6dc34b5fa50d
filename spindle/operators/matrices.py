"""Vector and matrix operators on distributed tables.

Vectors are rows ``(id, vec array<double>)`` and matrices are cell tables
``(matrix_id, i, j, value)``. Products whose output is quadratic by
definition (outer product, all-pairs distance) are cross joins; Spark
broadcasts a side only when adaptive execution measures it below the
broadcast threshold and otherwise runs a blocked cartesian product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.session import ensure_checkpoint_dir


def outer_product(x: DataFrame, y: DataFrame, x_key: str, y_key: str, x_val: str, y_val: str, out: str) -> DataFrame:
    """Every product ``x[i] * y[j]`` as ``(x_key, y_key, out)``."""
    return x.select(x_key, x_val).crossJoin(y.select(y_key, y_val)).select(
        x_key, y_key, (F.col(x_val) * F.col(y_val)).alias(out)
    )


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length double arrays (JVM-side, no Python)."""
    squares = F.zip_with(a, b, lambda u, v: (u - v) * (u - v))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, s: acc + s))


def pairwise_distance(x: DataFrame, y: DataFrame, x_id: str, y_id: str, vec: str) -> DataFrame:
    """Distance between every point of ``x`` and every point of ``y``: ``(x_id, y_id, distance)``.

    Vectors of unequal length raise instead of being silently truncated.
    """
    xs = x.select(F.col(x_id).alias("x_id"), F.col(vec).alias("_xv"))
    ys = y.select(F.col(y_id).alias("y_id"), F.col(vec).alias("_yv"))
    pairs = xs.crossJoin(ys)
    checked = F.when(
        F.size("_xv") == F.size("_yv"), euclidean(F.col("_xv"), F.col("_yv"))
    ).otherwise(F.raise_error(F.lit("vectors differ in length")))
    return pairs.select("x_id", "y_id", checked.cast("double").alias("distance"))


def nearest_neighbours(points: DataFrame, key: str, coordinates: Sequence[str], k: int = 5, crowd: int = 8) -> DataFrame:
    """The ``k`` nearest other points of each, by Euclidean distance: ``(key, place, neighbour_id, distance)``.

    The two or more coordinates are integers or decimals of up to two places.
    Distances compare exactly, ties go to the lower key, and points that lack a
    coordinate are left out. Points are laid on a grid in cells so narrow that a point shares
    its own with about ``crowd`` others, and meet only those of the cells around them. A point is
    done when its neighbours found so far are nearer than anything outside these cells can be;
    the others go on with wider cells, at first twice as wide. Equal points are searched
    for once, and only the lowest ``k + 1`` of them can be anyone's neighbours.
    """
    ensure_checkpoint_dir(points.sparkSession)
    names, mine = [f"_c{i}" for i in range(len(coordinates))], [f"_q{i}" for i in range(len(coordinates))]
    hundredths = [(F.col(c).cast("decimal(12,2)") * 100).cast("bigint").alias(n) for c, n in zip(coordinates, names)]
    placed = points.select(F.col(key).alias("_id"), *hundredths).dropna().checkpoint()
    lowest = F.row_number().over(Window.partitionBy(*names).orderBy("_id"))
    near = placed.withColumn("_n", lowest).where(F.col("_n") <= k + 1).drop("_n").checkpoint()
    span = near.select(F.greatest(*[F.max(c) - F.min(c) for c in names])).first()[0] or 0
    whole = "bigint" if span < 10**9 else "decimal(13,0)"  # that holds the squares
    open_ = near.select(*[F.col(n).alias(q) for n, q in zip(names, mine)]).distinct()

    def cell(c: str, width: int) -> Column:
        return F.col(c) - F.pmod(F.col(c), F.lit(width))

    width = 400
    while width > 1:
        cells = near.groupBy(*[cell(c, width) for c in names]).count()
        if (cells.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 0) <= crowd:
            break
        width //= 2

    grid, beside = [f"_g{i}" for i in range(len(names))], [f"_h{i}" for i in range(len(names))]
    found, wider = [], 2
    while True:
        last = width > span
        asking = open_.withColumns({g: cell(q, width) for g, q in zip(grid, mine)})
        there = near.withColumns({h: cell(n, width) for h, n in zip(beside, names)})
        around = asking.select(*grid).distinct()
        for g, h in zip(grid, beside):
            around = around.withColumn(h, F.explode(F.array(*[F.col(g) + step * width for step in (-1, 0, 1)])))
        around = around.join(there.select(*beside).distinct(), beside)
        squares = [(F.col(n) - F.col(q)).cast(whole) * (F.col(n) - F.col(q)).cast(whole) for n, q in zip(names, mine)]
        pairs = asking.join(around, grid).join(there, beside).withColumn("_d", sum(squares[1:], squares[0]))
        if not last:
            pairs = pairs.where(F.col("_d") <= width * width)
        place = F.row_number().over(Window.partitionBy(*mine).orderBy("_d", "_id"))
        best = pairs.withColumn("_n", place).where(F.col("_n") <= k + 1)
        lists = best.groupBy(*mine).agg(F.array_sort(F.collect_list(F.struct("_d", "_id"))).alias("_near")).checkpoint()
        found.append(lists if last else lists.where(F.size("_near") > k))
        open_ = lists.where(F.size("_near") <= k).select(*mine)
        if last or open_.isEmpty():
            break
        width *= wider
        wider *= 2
    every = found[0]
    for part in found[1:]:
        every = every.unionAll(part)
    every = every.select(*[F.col(q).alias(n) for n, q in zip(names, mine)], "_near")
    others = F.slice(F.filter("_near", lambda x: x["_id"] != F.col("_id")), 1, k)
    return (
        placed.join(every, names)
        .select("_id", F.posexplode(others).alias("_at", "_other"))
        .select(
            F.col("_id").alias(key),
            (F.col("_at") + 1).cast("bigint").alias("place"),
            F.col("_other._id").alias("neighbour_id"),
            F.sqrt(F.col("_other._d").cast("double") / 10000).alias("distance"),
        )
    )


def diagonal_product(cells: DataFrame, matrix: Sequence[str], out: str = "diagonal_product") -> DataFrame:
    """Per matrix: product of the non-zero diagonal cells as a double; 1.0 when there is none."""
    diag = F.when((F.col("i") == F.col("j")) & (F.col("value") != 0), F.col("value").cast("double"))
    return cells.groupBy(*matrix).agg(F.coalesce(F.product(diag), F.lit(1.0)).alias(out))


def containment_semi_join(left: DataFrame, left_key: str, right: DataFrame, right_key: str, element: str) -> DataFrame:
    """Distinct ``left_key`` values whose element set contains every element of some right-hand set.

    ``left`` and ``right`` are ``(key, element)`` pair tables; duplicate pairs
    are ignored. Keys with equal sets are merged on both sides, so each
    distinct left set is tested once however many keys have it. A right-hand
    set meets only left sets that hold its rarest element, so common elements
    don't bring everything together.
    """
    # collect_set de-duplicates map-side; a set holds at most the number of
    # distinct elements, however many pairs a hot key has.
    left_sets = left.groupBy(left_key).agg(F.array_sort(F.collect_set(element)).alias("_lset"))
    right_sets = right.groupBy(right_key).agg(F.array_sort(F.collect_set(element)).alias("_rset")).select("_rset").distinct()
    distinct_left = left_sets.select("_lset").distinct()
    holders = distinct_left.select(F.explode("_lset").alias("_e")).groupBy("_e").agg(F.count("*").alias("_n"))
    rarest = (
        right_sets.select("_rset", F.explode("_rset").alias("_e"))
        .join(holders, "_e", "left")
        .groupBy("_rset")
        .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_e")).alias("_rare"))
        .select("_rset", F.col("_rare._e").alias("_e"))
    )
    covers = F.size(F.array_except("_rset", "_lset")) == 0
    covering = distinct_left.select("_lset", F.explode("_lset").alias("_e")).join(rarest, "_e").where(covers).select("_lset")
    return left_sets.join(covering, "_lset", "left_semi").select(left_key)
