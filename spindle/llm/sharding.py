"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts stand together.
Each round counts the exact bytes below evenly spaced keys, in all partitions at
once, and looks closer at the interval that holds each boundary, until boundaries
lie within tolerance of where they should. Then all rows move once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.session import ensure_checkpoint_dir

KEY_BITS = 60
#: Bits of the key that a round resolves, so a round sends at most 4,096 counts per boundary.
ROUND_BITS = 12


@dataclass
class _Boundary:
    """A shard's end. It lies among the rows, ``size`` in all, whose key starts with the first ``bits`` bits of ``low``."""

    wanted: float
    low: int = 0
    before: int = 0
    size: int = 0
    bits: int = 0

    def miss(self) -> float:
        """How far the wanted size is from that below the nearer edge."""
        return min(self.wanted - self.before, self.before + self.size - self.wanted)

    def key(self) -> int:
        """The nearer edge: rows with a smaller key come before the boundary."""
        upper = self.before + self.size - self.wanted < self.wanted - self.before
        return self.low + (1 << (KEY_BITS - self.bits) if upper else 0)


def _find(rows: DataFrame, key: str, wanted: list[float], slack: float) -> list[_Boundary]:
    """Boundaries with the wanted sizes below them, within ``slack`` unless rows of one key prevent it."""
    found = [_Boundary(w) for w in wanted]
    open_ = list(found)
    for bits in range(0, KEY_BITS, ROUND_BITS):
        parents = sorted({b.low >> (KEY_BITS - bits) for b in open_})
        inside = rows.where(F.shiftright(key, KEY_BITS - bits).isin(parents)) if bits else rows
        cell = F.shiftright(key, KEY_BITS - bits - ROUND_BITS)
        cells = sorted(map(tuple, inside.groupBy(cell).agg(F.sum("size")).collect()))
        for b in open_:
            parent = b.low >> (KEY_BITS - bits)
            b.bits, b.size = bits + ROUND_BITS, 0
            for at, size in cells:
                if at >> ROUND_BITS == parent:
                    b.before += b.size
                    b.low, b.size = at << (KEY_BITS - b.bits), size
                    if b.before + size > b.wanted:
                        break
        open_ = [b for b in open_ if b.miss() > slack]
        if not open_:
            break
    return found


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.005, group_tolerance: float = 0.02) -> DataFrame:
    """``docs`` with ``size``, ``shard`` from 0 and ``slot``, its place in the shard from 0 without gaps.

    The size is the UTF-8 bytes of the text (null: none) plus 1. Boundaries miss
    equal sizes by at most ``tolerance`` of a shard, or half a document. Equal texts
    share a shard as long as that misses by at most ``group_tolerance``; a larger
    group is cut by a hash of ``doc_id``. Columns of these names are replaced; all rows stay.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.drop("size", "shard", "slot")
    text = F.col("text").cast("string")
    first_key = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - KEY_BITS)
    second_key = F.shiftrightunsigned(F.xxhash64(F.lit(1), F.col("doc_id").cast("long")), 64 - KEY_BITS)
    keyed = docs.withColumns({"size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1, "_key": first_key, "_tie": second_key})
    slim = keyed.select("size", "_key", "_tie").checkpoint()

    total = slim.agg(F.sum("size")).first()[0] or 0
    part = total / shards
    shard = F.lit(0)
    for end in _find(slim, "_key", [part * i for i in range(1, shards)], tolerance * part):
        if end.miss() <= group_tolerance * part:
            below = F.col("_key") < end.key()
        else:
            copies = slim.where(F.col("_key") == end.low)
            inside = _find(copies, "_tie", [end.wanted - end.before], tolerance * part)[0]
            below = (F.col("_key") < end.low) | ((F.col("_key") == end.low) & (F.col("_tie") < inside.key()))
        shard = shard + F.when(below, 0).otherwise(1)

    # Slots are counted in cells of a shard, small enough for a task and even whatever the texts.
    cells = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    cell = F.pmod("_tie", F.lit(cells)).cast("int")
    counts = slim.groupBy(shard.alias("_of_shard"), cell.alias("_of_cell")).count()
    ahead = Window.partitionBy("_of_shard").orderBy("_of_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_of_shard", "_of_cell", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_start"))
    placed = keyed.withColumns({"shard": shard.cast("int"), "_cell": cell})
    inside = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key", "_tie", "doc_id"))
    numbered = placed.withColumn("_number", inside).join(F.broadcast(starts), (F.col("shard") == F.col("_of_shard")) & (F.col("_cell") == F.col("_of_cell")))
    return numbered.select(*docs.columns, "size", "shard", (F.col("_start") + F.col("_number") - 1).cast("long").alias("slot"))
