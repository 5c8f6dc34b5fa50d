"""Document fingerprints from closed syncmers.

A run of ``SPAN`` bytes is an anchor when, of the shorter runs inside it, the one
with the smallest hash is the first or the last. That depends on nothing outside
the run, so texts that share a passage share its anchors wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm import arrow_text
from spindle.llm.workers import on_workers

#: Bytes of an anchor, and of the runs inside it; about one position in eight is an anchor.
SPAN = 24
INNER = 8
#: Anchors that a fingerprint keeps: those with the smallest hashes.
KEPT = 64


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima of doubling widths."""
    least, covered = values, 1
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    return np.minimum(least[: len(values) - width + 1], least[width - covered :])


def text_anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and hashes of a text's anchors, in order.

    A text without any, as short ones are, is one anchor as a whole.
    """
    positions, hashes = [], []
    for start in range(0, max(1, len(text) - SPAN + 1), arrow_text.PIECE_BYTES):
        part = text[start : start + arrow_text.PIECE_BYTES + SPAN - 1]
        up, down = arrow_text.powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(arrow_text.BYTE_VALUES[part] * up[:-1], out=total[1:])
        if len(part) >= SPAN:
            inner = arrow_text.mix((total[INNER:] - total[:-INNER]) * down[:-INNER])
            width = SPAN - INNER + 1
            least = _least_of(inner, width)
            found = np.flatnonzero((inner[: len(least)] == least) | (inner[width - 1 :] == least))
            positions.append(found + start)
            hashes.append(arrow_text.mix((total[found + SPAN] - total[found]) * down[found] + np.uint64(1)))
    if len(text) and not sum(map(len, positions)):
        return np.zeros(1, np.int64), arrow_text.mix(total[-1:] + np.uint64(len(text)))
    return (np.concatenate(positions), np.concatenate(hashes)) if positions else (np.empty(0, np.int64), np.empty(0, np.uint64))


def _anchors():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches):
            data, bounds = arrow_text.utf8(batch.column("text"))
            found = [text_anchors(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([p for p, _ in found], pa.list_(pa.int64())), pa.array([h.view(np.int64) for _, h in found], pa.list_(pa.int64()))],
                names=["doc_id", "positions", "hashes"],
            )

    return run


def _prints(column: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches, column):
            data, bounds = arrow_text.utf8(batch.column(column))
            prints = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                least = np.unique(text_anchors(data[a:b])[1] >> np.uint64(24))[:KEPT]
                prints.append(" ".join([f"{h:010x}" for h in least.tolist()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.string())], names=[*batch.schema.names, name])

    return run


def anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, positions, hashes``: every anchor of each whole text, to match passages by place.

    Positions count UTF-8 bytes. A null or empty text has none.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(on_workers(_anchors), "doc_id long, positions array<long>, hashes array<long>")


def _passages():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, other, *lists in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "other_id", "positions", "hashes", "other_positions", "other_hashes"))):
                places, hashes, other_places, other_hashes = (np.array(x, np.int64) for x in lists)
                order = np.argsort(other_hashes, kind="stable")
                lo, hi = (np.searchsorted(other_hashes[order], hashes, side) for side in ("left", "right"))
                mine = np.repeat(np.arange(len(hashes)), hi - lo)
                theirs = order[np.arange(len(mine)) + np.repeat(lo - np.cumsum(hi - lo) + (hi - lo), hi - lo)]
                shift = other_places[theirs] - places[mine]
                along = np.lexsort((mine, shift))
                mine, shift = mine[along], shift[along]
                cuts = np.flatnonzero((np.diff(mine) != 1) | (np.diff(shift) != 0)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(mine)]):
                    if a < b:
                        start = int(places[mine[a]])
                        out.append((doc, other, start, start + int(shift[a]), int(places[mine[b - 1]]) - start + SPAN))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "other_id", "start", "other_start", "size"])

    return run


def shared_passages(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, other_id, start, other_start, size``: what each of the given ``pairs`` of documents has in common.

    Anchors match by hash, and those that follow each other in both texts at one distance make
    a passage. It spans from its first anchor to its last, in UTF-8 bytes, so the common part may
    reach a little further. Texts without a real anchor match only as a whole, with the size of one.
    Pairs that share nothing, or name an unknown document, are absent.
    """
    found = anchors(docs)
    others = found.select(F.col("doc_id").alias("other_id"), F.col("positions").alias("other_positions"), F.col("hashes").alias("other_hashes"))
    both = pairs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("other_id").cast("long").alias("other_id")).join(found, "doc_id").join(others, "other_id")
    return both.mapInArrow(on_workers(_passages), "doc_id long, other_id long, start long, other_start long, size long")


def with_fingerprints(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a fingerprint of the whole text in ``column``: ten hex digits for each kept anchor.

    Equal texts have equal fingerprints; that of a null or empty text is empty.
    All rows and columns stay; a column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    schema = docs.select("*", F.lit("").cast("string").alias(name)).schema
    return docs.mapInArrow(on_workers(_prints, column, name), schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How much of two texts is common to both, from 0 to 1, by their fingerprints.

    Estimated on the smallest hashes of both together, which are a fair sample of
    all their anchors. Two empty fingerprints are alike, an empty one and another not.
    """
    sides = [F.when(F.length(x) > 0, F.split(x, " ")).otherwise(F.array().cast("array<string>")) for x in (a, b)]
    least = F.slice(F.array_sort(F.array_union(*sides)), 1, KEPT)
    shared = F.size(F.array_intersect(F.array_intersect(least, sides[0]), sides[1])) / F.size(least)
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(2 * shared / (1 + shared))
