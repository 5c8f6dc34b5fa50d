"""Mix sources to target weights by dealing equal blocks of words.

The mix is cut into blocks of equally many words. Each goes to the source with the
highest quotient of its target by 1, 3, 5, ... for the blocks it has (Sainte-Laguë),
so any stretch of the mix keeps the weights and each shard gets its quota of whole
blocks of every source. A source's documents stand in a seeded order that is cut into
blocks; one shard after the other takes the next ones, beginning anew at the end. Only
documents at the cuts are parted.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.session import ensure_checkpoint_dir

_NO_BLANK = r"[^\x20\x09-\x0D]+"


def size_in_words(text: str | Column) -> Column:
    """Runs of anything but white space in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_NO_BLANK)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: the words that each source should give.

    Sources take ``weights`` in turn, in code point order, null last. All together
    should give ``share`` times the words there are; what a source can't give
    within ``most`` times its size goes to the others by their weights.
    """
    # One row per source from here on, so a window over all of them is small.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # Sources reach their limit in the order of limit by weight. The level is what a
    # unit of weight gets once all before have stopped; the first that it doesn't fill sets it.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    wanted = share * F.sum("source_size").over(Window.partitionBy())
    filled = sources.withColumn("limit", most * F.col("source_size")).withColumns({"level": (wanted - stopped) / open_weight, "place": F.row_number().over(order)})
    unfilled = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))
    final = F.min(unfilled).over(Window.partitionBy())["level"]
    return filled.select("source", "source_size", F.least("limit", F.coalesce(final * F.col("weight"), "limit")).alias("target"))


def block_quotas(targets: DataFrame, blocks: int | None = None, shards: int = 8, block_words: int = 1) -> DataFrame:
    """``source, shard, quota, block_words``: the blocks that each source gives each shard.

    The mix has ``blocks`` blocks, or as many as ``block_words`` asks for. The first blocks of a mix, however
    many, give each source its target by a common divisor, rounded. Rounding moves their
    number by at most half a block per source, so only quotients that near to the divisor
    are listed and ranked: about two per source, however many blocks there are.
    """
    every = Window.partitionBy()
    total = F.sum("target").over(every)
    count = F.greatest(F.round(total / block_words), F.lit(1)) if blocks is None else F.lit(blocks)
    sized = targets.where("target > 0").select("source", "target", total.alias("total"), count.cast("long").alias("blocks"), (F.count("*").over(every) / 2 + 1).alias("margin"))
    ends = sized.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("end", F.ceil((F.col("shard") + 1) * F.col("blocks") / shards))
    seats = lambda number: F.floor(F.col("target") / F.col("total") * F.greatest(number, F.lit(0)) + 0.5)
    sure = ends.withColumns({"sure": seats(F.col("end") - F.col("margin")), "most": seats(F.col("end") + F.col("margin"))})
    sure = sure.withColumn("open", F.col("end") - F.sum("sure").over(Window.partitionBy("shard")))
    near = sure.withColumn("seat", F.explode(F.sequence("sure", "most")))
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    place = F.row_number().over(Window.partitionBy("shard").orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "seat"))
    dealt = near.withColumn("won", (place <= F.col("open")).cast("long")).groupBy("source", "shard").agg(
        (F.first("sure") + F.sum("won")).alias("so_far"), F.first(F.col("total") / F.col("blocks")).alias("block_words")
    )
    before = F.lag("so_far", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return dealt.select("source", "shard", (F.col("so_far") - before).alias("quota"), "block_words")


def _shard_ranges(plan: DataFrame, quotas: DataFrame, shards: int) -> DataFrame:
    """``plan`` with ``ranges``: the words of a source's line, counted on over its repeats, that each shard takes.

    Whole blocks come short of the source's ``words`` or go past them by about half a block at
    most. The last one is cut, or a rest added to a shard that depends on the source.
    """
    until = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    edge = lambda number: F.round(number * F.col("block_words")).cast("long")
    dealt = quotas.select(F.col("source").alias("_from"), F.struct(edge(until - F.col("quota")).alias("first"), edge(until).alias("end"), F.col("shard").cast("int").alias("shard")).alias("range"))
    dealt = dealt.groupBy("_from").agg(F.array_sort(F.collect_list("range")).alias("dealt"))
    rest = F.struct(F.element_at("dealt", -1)["end"].alias("first"), F.col("words").alias("end"), F.pmod(F.xxhash64("source"), F.lit(shards)).cast("int").alias("shard"))
    cut = F.transform(F.concat("dealt", F.array(rest)), lambda x: F.struct(x["first"].alias("first"), F.least(x["end"], "words").alias("end"), x["shard"].alias("shard")))
    joined = plan.join(dealt, F.col("source").eqNullSafe(F.col("_from")), "left")
    return joined.withColumn("ranges", F.filter(cut, lambda x: x["end"] > x["first"])).drop("_from", "dealt")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, block_words: int = 1024, shards: int = 8, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, parts``: the words of each document that the mix takes.

    ``parts`` lists them by ``shard``, with the ``start`` of the part in the document and its
    ``words``. ``taken`` is their sum and at most ``most`` times the size. The same table
    and seed give the same mix, whatever its partitions. A null text has size 0;
    null sources are one source. Rows that repeat or lack a ``doc_id`` count as
    documents of their own; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size_in_words(F.col("text").cast("string")).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most)
    words = F.least(F.round("target"), F.floor(most * F.col("source_size"))).cast("long")
    plan = _shard_ranges(targets.withColumn("words", words), block_quotas(targets, shards=shards, block_words=block_words), shards)

    # Words before each document in its source's order: those in earlier cells of the
    # order, then those in the cell. A source of any size is spread over all cells.
    cells = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = sizes.withColumn("order", order).withColumn("cell", F.floor((F.shiftrightunsigned("order", 33) * cells) / F.lit(1 << 31)))
    totals = placed.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("_source"), F.col("cell").alias("_cell"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("cell_start"))
    inside = Window.partitionBy("source", "cell").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined = placed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("_cell")))

    def parts(repeat: Column) -> Column:
        begin = F.col("cell_start") + F.col("before") + repeat * F.col("source_size")
        start = lambda x: F.greatest(x["first"] - begin, F.lit(0))
        return F.transform("ranges", lambda x: F.struct(x["shard"].alias("shard"), start(x).alias("start"), (F.least(x["end"] - begin, "size") - start(x)).alias("words")))

    every = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(ceil(most) - 1)), parts))
    mixed = lined.join(plan.withColumnRenamed("source", "_of").drop("words"), F.col("source").eqNullSafe(F.col("_of")))
    mixed = mixed.withColumn("parts", F.coalesce(F.filter(every, lambda x: x["words"] > 0), F.array()))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "parts")
