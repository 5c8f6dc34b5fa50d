"""Find passages of test items in documents, and remove them or the documents.

Every run of ten words of a test item is a window; a shorter item is one as a whole.
The hashes of all windows go to every task, which slides over the words of each
document and looks up the runs that begin at each. Where a hash is found, the words
themselves are compared, so no document is marked by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm import arrow_text
from spindle.llm.workers import on_workers

WINDOW = 10
#: Bytes of test items whose windows go to the tasks at a time.
PART_BYTES = 8 << 20
LEAK = "struct<n_words:long,n_hit:long,item_ids:array<string>,spans:array<struct<start:int,end:int>>>"

_CODES = np.arange(256)
#: All bytes but digits, letters and those of characters beyond ASCII part words.
_BETWEEN = ~((_CODES >= 48) & (_CODES <= 57) | (_CODES >= 65) & (_CODES <= 90) | (_CODES >= 97) & (_CODES <= 122) | (_CODES >= 128))
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class Words:
    """The words of some texts, and the hashes of their runs."""

    def __init__(self, texts: pa.Array, seed: int = 0):
        self.data, bounds = arrow_text.utf8(texts)
        hashes, self.begins, self.ends = arrow_text.words(self.data, bounds, _BETWEEN)
        self.hashes = arrow_text.mix(hashes + np.uint64(seed))
        self.bounds = np.searchsorted(self.begins, bounds)
        self.text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))

    def runs(self, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """The hashes of the runs of 1, 2, ... words that begin at each word, without their last places."""
        joined = self.hashes
        for length in range(1, min(longest, len(self.hashes)) + 1):
            if length > 1:
                joined = arrow_text.mix(joined[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[length - 1 :])
            yield length, joined

    def said(self, first: int, end: int) -> bytes:
        """The words of a run in lower case, parted by blanks."""
        return b" ".join([self.data[a:b].tobytes().translate(_LOWER) for a, b in zip(self.begins[first:end], self.ends[first:end])])


class Windows:
    """The windows of test items by length and hash, each with the items that hold it."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int):
        self.item_ids, self.lengths, clash, seed = item_ids, {}, True, -1
        while clash:  # until different windows have different hashes
            seed, clash = seed + 1, False
            self.seed, self.words = seed, Words(texts, seed)
            sizes = np.diff(self.words.bounds)
            wanted = np.repeat(np.minimum(sizes, window), sizes)
            fits = np.arange(len(wanted)) + wanted <= self.words.text_ends
            for length, joined in self.words.runs(window):
                starts = np.flatnonzero((wanted == length) & fits)
                if not len(starts):
                    continue
                keys = joined[starts]
                order = np.argsort(keys, kind="stable")
                keys, starts = keys[order], starts[order]
                again = np.flatnonzero(keys[1:] == keys[:-1])
                clash |= any(self.words.said(a, a + length) != self.words.said(b, b + length) for a, b in zip(starts[again], starts[again + 1]))
                seen = np.zeros(1 << 20, bool)
                seen[keys >> np.uint64(44)] = True
                self.lengths[length] = keys, starts, seen

    def found(self, docs: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word and length of each window in ``docs``, and its first and last place among those of its length."""
        out = [(np.empty(0, np.int64),) * 4]
        for length, joined in docs.runs(max(self.lengths, default=0)):
            if length not in self.lengths:
                continue
            keys, starts, seen = self.lengths[length]
            at = np.flatnonzero(seen[joined >> np.uint64(44)])
            at = at[at + length <= docs.text_ends[at]]
            lo = np.searchsorted(keys, joined[at])
            same = keys[np.minimum(lo, len(keys) - 1)] == joined[at]
            at, lo = at[same], lo[same]
            at, lo = self._confirmed(docs, at, lo, starts, length)
            out.append((at, np.full(len(at), length), lo, np.searchsorted(keys, joined[at], "right")))
        return tuple(np.concatenate(x) for x in zip(*out))

    def _confirmed(self, docs: Words, at: np.ndarray, lo: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Those whose words are the same. Neighbours that follow one item are compared at once."""
        item = starts[lo]
        cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(item) != 1)) + 1
        right = np.zeros(len(at), bool)
        for a, b in zip([0, *cuts], [*cuts, len(at)]):
            if a < b:
                whole = b - a - 1 + length
                right[a:b] = docs.said(at[a], at[a] + whole) == self.words.said(item[a], item[a] + whole) or [
                    docs.said(x, x + length) == self.words.said(y, y + length) for x, y in zip(at[a:b], item[a:b])
                ]
        return at[right], lo[right]

    def items(self, lengths: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> list[str]:
        """Ids of all items that hold some of these windows, sorted."""
        held = set()
        for length, a, b in set(zip(lengths.tolist(), lo.tolist(), hi.tolist())):
            owners = np.searchsorted(self.words.bounds, self.lengths[length][1][a:b], "right") - 1
            held.update(self.item_ids[i] for i in owners.tolist())
        return sorted(held - {None})


def _scan(shared):
    """Add what windows are found to what ``_leak`` holds from windows before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in arrow_text.slices(batches):
            docs = Words(batch.column("text"), windows.seed)
            at, length, lo, hi = windows.found(docs)
            before = batch.column("_leak").to_pylist()
            steps = np.zeros(len(docs.begins) + 1, np.int64)
            np.add.at(steps, at, 1)
            np.add.at(steps, at + length, -1)
            hit = np.cumsum(steps)[:-1] > 0
            rows, owner = [], np.searchsorted(docs.bounds, at, "right") - 1
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(batch.num_rows + 1))
            first_bytes = docs.begins
            text_starts = arrow_text.utf8(batch.column("text"))[1]
            for row, (a, b) in enumerate(zip(docs.bounds[:-1], docs.bounds[1:])):
                old = before[row]
                mine = order[cuts[row] : cuts[row + 1]]
                if not len(mine) and not (old and old["n_hit"]):
                    rows.append({"n_words": int(b - a), "n_hit": 0, "item_ids": [], "spans": []})
                    continue
                covered = hit[a:b].copy()
                # Code points before each byte of the text, for the ends of words only.
                text = docs.data[text_starts[row] : text_starts[row + 1]]
                points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
                starts, ends = points[first_bytes[a:b] - text_starts[row]], points[docs.ends[a:b] - text_starts[row]]
                for span in old["spans"] if old else ():
                    covered |= (starts >= span["start"]) & (ends <= span["end"])
                edge = np.diff(np.concatenate([[0], covered.view(np.int8), [0]]))
                spans = [{"start": int(starts[i]), "end": int(ends[j - 1])} for i, j in zip(np.flatnonzero(edge > 0), np.flatnonzero(edge < 0))]
                items = windows.items(length[mine], lo[mine], hi[mine])
                rows.append({"n_words": int(b - a), "n_hit": int(covered.sum()), "item_ids": sorted({*items, *(old["item_ids"] if old else ())}), "spans": spans})
            place = batch.schema.get_field_index("_leak")
            yield batch.set_column(place, batch.schema.field(place), pa.array(rows, batch.schema.field(place).type))

    return run


def with_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with ``leak``: what each whole text holds of the test items' windows.

    ``n_words`` and ``n_hit`` count the words of the text and those inside a window;
    ``spans`` are the places of the latter in code points, the end exclusive; ``item_ids`` are
    the items whose windows occur, sorted as text. Letters A to Z count as lower case, and
    anything but letters, digits and characters beyond ASCII parts words.

    Only ``part_bytes`` of test items are held in memory at a time; with more, documents are
    read once for each part, and hits add up. Null and empty texts have no words; so have
    such items. Rows that repeat an item's id are one item; items without an id mark
    words and aren't listed. All rows and columns stay; one called ``leak`` is replaced.
    """
    spark = docs.sparkSession
    tests = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text <> ''")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(size // part_bytes)
    found = docs.drop("leak").withColumns({"text": F.col("text").cast("string"), "_leak": F.lit(None).cast(LEAK)})
    for part in range(parts):
        mine = tests.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(Windows(mine["item_id"].to_pylist(), mine["text"].combine_chunks(), window))
        found = found.mapInArrow(on_workers(_scan, shared), found.schema)
    return found.withColumnRenamed("_leak", "leak")


def without_leaks(docs: DataFrame, items: DataFrame, most: float = 0.5, **options) -> DataFrame:
    """``docs`` without the passages of test items, and without documents in which they are over ``most`` of the words.

    Columns stay as they are but for ``text``. With ``most=0`` every document with a hit goes.
    """
    found = with_leaks(docs, items, **options).where(F.col("leak.n_hit") <= most * F.col("leak.n_words"))
    return found.withColumn("text", _cut(F.col("text"), F.col("leak.spans"))).select(*docs.columns)


def _cut(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda x: x["end"]))
    ends = F.concat(F.transform(spans, lambda x: x["start"]), F.array(F.length(text)))
    left = F.transform(F.arrays_zip(starts, ends), lambda x: F.substring(text, x["0"] + 1, x["1"] - x["0"]))
    return F.when(F.size(spans) > 0, F.array_join(left, "")).otherwise(text)
