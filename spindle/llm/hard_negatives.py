"""Hard negatives: rows that score near an anchor's positives but carry another label.

Scores are inner products of whole numbers, so they are exact. Each row is stored as bit
planes: bit b of eight neighbouring components is one byte. For an anchor, a table
holds the sums of every subset of eight components; a byte of a plane looks up its sum, and
the planes' sums are added from the highest bit down, doubling in between.

Anchors are taken in blocks of bounded size, each against all rows: once to find their
positives and once, with these known, to find the negatives. Tasks keep only rows that
can still be among the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.workers import on_workers
from spindle.session import ensure_checkpoint_dir

#: Anchors whose rows go to all tasks at a time, those whose tables are in use at a time, and rows scored together.
BLOCK, TABLES, ROWS = 20_000, 64, 4_096
_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """``values`` (rows, components), none below 0, as bytes (rows, planes, groups of eight components), highest plane first."""
    shifts = np.arange(planes - 1, -1, -1)[:, None]
    return np.packbits((values[:, None, :] >> shifts) & 1, axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sums of all its subsets (groups, 256, anchors)."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((groups, 8, len(anchors)), np.int64)
    parts.reshape(groups * 8, -1)[: anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), np.int64)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + parts[:, i, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray, least: int, totals: np.ndarray) -> np.ndarray:
    """Inner products (rows, anchors); ``least`` was taken from all components before they were packed."""
    out = np.zeros((len(planes), sums.shape[2]), np.int64)
    for plane in range(planes.shape[1]):
        out <<= 1
        for group in range(planes.shape[2]):
            out += sums[group][planes[:, plane, group]]
    return out + least * totals


def _packed(scale: float, least: int, planes: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.full((batch.num_rows, size), -least, np.int64)
            for row, vector in enumerate(batch.column("vector").to_pylist()):
                values[row, : len(vector)] += np.floor(scale * np.array(vector, np.float64)).astype(np.int64)
            packed = bit_planes(values, planes).reshape(batch.num_rows, -1)
            bits = pa.array([x.tobytes() for x in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), bits], names=["vec_id", "label", "bits"])

    return run


def _first(ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` by falling score, then by id."""
    if len(score) > 4 * count:
        near = np.flatnonzero(score >= np.partition(score, -count)[-count])
        return near[np.lexsort((ids[near], -score[near]))[:count]]
    return np.lexsort((ids, -score))[:count]


def _search(shared, shape: tuple[int, int], least: int, count: int):
    """The first rows of a task for each anchor: of its own label, or within a range of scores of another.

    ``shared`` holds the anchors' ids, labels and bytes and, for the second search, a list of
    positives for each with their scores and the range of scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, bits, positives = shared.value
        planes = np.frombuffer(b"".join(bits), np.uint8).reshape(-1, *shape)
        weights = 1 << np.arange(shape[0] - 1, -1, -1, dtype=np.int64)
        anchors = np.tensordot(np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64), weights, (1, 0)) + least
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

        def keep(key: tuple[int, int], ids: np.ndarray, score: np.ndarray) -> None:
            if len(ids):
                if key in best:
                    ids, score = np.concatenate([best[key][0], ids]), np.concatenate([best[key][1], score])
                first = _first(ids, score, count)
                best[key] = ids[first], score[first]

        tables: dict[int, np.ndarray] = {}
        for ids, labels, rows in _gathered(batches, shape):
            for start in range(0, len(anchors), TABLES):
                mine = anchors[start : start + TABLES]
                if start not in tables:
                    if len(tables) >= 32:
                        tables.clear()
                    tables[start] = subset_sums(mine)
                found = np.ascontiguousarray(scores(rows, tables[start], least, mine.sum(axis=1)).T)
                for i, score in enumerate(found, start):
                    same = labels == anchor_labels[i]
                    if positives is None:
                        at = np.flatnonzero(same & (ids != anchor_ids[i]))
                        keep((i, 0), ids[at], score[at])
                        continue
                    if not positives[i]:
                        continue
                    at = np.flatnonzero(~same & (score >= min(p[2] for p in positives[i])) & (score <= max(p[3] for p in positives[i])))
                    for place, (_, _, lo, hi) in enumerate(positives[i]):
                        within = at[(score[at] >= lo) & (score[at] <= hi)]
                        keep((i, place), ids[within], score[within])
        out = []
        for (i, place), (ids, score) in best.items():
            positive = positives[i][place][:2] if positives else (None, None)
            out += [(anchor_ids[i], *positive, x, y) for x, y in zip(ids.tolist(), score.tolist())]
        columns = zip(*out) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    return run


def _gathered(batches: Iterator[pa.RecordBatch], shape: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and bit planes of ``ROWS`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            planes = np.frombuffer(b"".join(part.column("bits").to_pylist()), np.uint8).reshape(-1, *shape)
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), planes


def _ranked(found: DataFrame, count: int, *key: str) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, scale: float = 256, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, task_rows: int = 1_000_000
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; ``anchors`` tells which rows are anchors.
    A component x counts as floor(``scale`` * x), and a score is an inner product; higher ones
    come first, ties by ``vec_id``. An anchor's positives are its first rows of the same label.
    Its negatives for a positive are the first rows of other labels with ``least`` to ``most``
    percent of the positive's score; an anchor or positive without any is absent.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part.
    Vectors may differ in length; missing components count as 0. Of rows that repeat a
    ``vec_id`` the one with the lowest label and vector counts. Components may reach 2**24
    after scaling. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"), anchors.alias("anchor"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null").where(finite)
    low, high, size, count = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector")), F.count("*")).first()
    floor = min(0, int(np.floor(scale * (low or 0))))
    planes = max(1, (max(0, int(np.floor(scale * (high or 0)))) - floor).bit_length())
    shape = planes, max(1, -(-(size or 0) // 8))

    once = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    schema = "vec_id long, label long, bits binary"
    pack = on_workers(_packed, scale, floor, planes, shape[1] * 8)
    tasks = max(spark.sparkContext.defaultParallelism, -(-count // task_rows))
    packed = once.select("vec_id", "label", "vector").mapInArrow(pack, schema).repartition(tasks).checkpoint()
    asking = once.where("anchor").select("vec_id", "label", "vector").mapInArrow(pack, schema).checkpoint()

    blocks = -(-asking.count() // BLOCK)
    mined = spark.createDataFrame([], _FOUND + ", rank int")
    for block in range(blocks):
        # By hash, so a block may be a few rows larger than the others.
        own = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids, labels, bits = (own[c].to_pylist() for c in ("vec_id", "label", "bits"))
        share = spark.sparkContext.broadcast
        near = packed.mapInArrow(on_workers(_search, share((ids, labels, bits, None)), shape, floor, positives), _FOUND)
        known: dict[int, list[tuple[int, int, int, int]]] = {}
        for row in _ranked(near, positives, "anchor_id").select("anchor_id", "other_id", "score").collect():
            known.setdefault(row[0], []).append((row[1], row[2], -(-least * row[2] // 100), most * row[2] // 100))
        ranges = [known.get(i, []) for i in ids]
        hard = packed.mapInArrow(on_workers(_search, share((ids, labels, bits, ranges)), shape, floor, negatives), _FOUND)
        mined = mined.union(_ranked(hard, negatives, "anchor_id", "positive_id").checkpoint())
    return mined.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
