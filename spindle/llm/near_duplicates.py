"""Near-duplicate groups by b-bit MinHash, confirmed on whole shingle sets.

1. Each document's shingle set gets 128 minima. Runs of four make 32 band keys;
   the low two bits of every minimum are packed into four longs.
2. Documents with equal sets collapse to the one with the smallest id.
3. Documents that share a band key are candidates. Each is first paired with the
   smallest id of its bucket, which settles most members of large buckets. The
   packed bits estimate each pair's similarity, corrected for chance matches;
   clearly unlike pairs go. Members unlike the smallest id may still be like
   others of the bucket, so their packed bits are compared.
4. Candidates connected by the remaining pairs meet in one task, which compares
   their whole shingle sets. A collection too large for a task is cut into
   blocks, see ``links_within``.

Two sets with a similarity of 0.8 share none of the 32 bands once in 20 million
cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm import arrow_text
from spindle.llm.workers import on_workers
from spindle.operators.graph import connected_components
from spindle.session import ensure_checkpoint_dir

MINIMA = 128
BAND_ROWS = 4
_LOW_BITS = 0x5555555555555555
_SEEDS = arrow_text.mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:MINIMA].astype(np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _SEEDS[MINIMA:].astype(np.uint32)[:, None]
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of the hash functions."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(small), 4096):
        np.minimum(least, (small[start : start + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def _packed(least: np.ndarray) -> np.ndarray:
    low = (least ^ (least >> np.uint32(15))).astype(np.uint64) & np.uint64(3)
    return (low.reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = arrow_text.mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches):
            rows = []
            for shingles in arrow_text.shingle_sets(batch.column("text"), words):
                if len(shingles):
                    least = minima(shingles)
                    sums = shingles.sum(), arrow_text.mix(shingles).sum()
                    bits, bands = _packed(least), _band_keys(least)
                else:
                    sums, bits, bands = (0, 0), np.empty(0, np.uint64), np.empty(0, np.uint64)
                rows.append((len(shingles), *np.array(sums, np.uint64).view(np.int64), bits.view(np.int64), bands.view(np.int64)))
            sizes, a, b, bits, bands = zip(*rows)
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bits, lists), pa.array(bands, lists)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bits", "bands"],
            )

    return run


def _estimate(a: str, b: str):
    """Similarity from two packed signatures, less the quarter of fields that match by chance."""
    same = F.lit(0)
    for i in range(MINIMA // 32):
        differ = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        either = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
        same = same + F.bit_count(F.bitwise_not(either).bitwiseAND(F.lit(_LOW_BITS)))
    return (same / MINIMA - 0.25) / 0.75


def like_labels(bits: np.ndarray, least: float) -> np.ndarray:
    """Label each packed signature with the first that estimates of ``least`` or more lead to."""
    labels = np.arange(len(bits))
    enough = MINIMA * (0.25 + 0.75 * least)
    left, fields = labels.copy(), np.ascontiguousarray(bits.T)
    while len(left) > 1:
        seed = left[0]
        queue, left, fields = [seed], left[1:], fields[:, 1:]
        while queue and len(left):
            differ = fields ^ bits[queue.pop()][:, None]
            differ |= differ >> np.uint64(1)
            like = np.bitwise_count(~differ & np.uint64(_LOW_BITS)).sum(axis=0) >= enough
            if like.any():
                labels[left[like]] = seed
                queue.extend(left[like].tolist())
                left, fields = left[~like], fields[:, ~like]
    return labels


def _likes(least: float):
    return lambda column: np.frombuffer(b"".join(column.to_pylist()), ">u8").astype(np.uint64).reshape(len(column), -1), lambda bits: like_labels(np.array(bits), least)


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the first set it is linked to, directly or through others.

    Two sets are linked when ``percent`` % of their union is common to both.
    Common elements are counted through an index from element to sets, which
    shrinks as sets find their label.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    labels = np.full(len(sets), -1, np.int64)
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, int(100 * common < percent * (sizes.sum() - common))])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    n_elements = int(element.max()) + 1

    def index() -> tuple[np.ndarray, np.ndarray]:
        open_ = labels[owner] < 0
        order = np.argsort(element[open_], kind="stable")
        counts = np.bincount(element[open_], minlength=n_elements)
        return owner[open_][order], np.concatenate([[0], np.cumsum(counts)])

    holders, bounds = index()
    indexed = len(sets)
    for seed in range(len(sets)):
        if labels[seed] >= 0:
            continue
        labels[seed] = seed
        queue = [seed]
        while queue:
            left = int((labels < 0).sum())
            if not left:
                return labels
            if left < indexed // 2:
                holders, bounds = index()
                indexed = left
            at = queue.pop()
            mine = element[starts[at] : starts[at + 1]]
            lo, n = bounds[mine], bounds[mine + 1] - bounds[mine]
            where = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            common = np.bincount(holders[where], minlength=len(sets))
            found = np.flatnonzero((labels < 0) & (100 * common >= percent * (sizes + sizes[at] - common)))
            labels[found] = seed
            queue.extend(found.tolist())
    return labels


def shared_shingles(words: int, percent: int):
    return lambda column: arrow_text.shingle_sets(column, words), lambda sets: linked_labels(sets, percent)


def _labelled(kind, *args):
    """Over rows sorted by group and block, link the documents of each block to the first they lead to.

    ``kind`` gives two functions: one reads what is compared from a column, one labels a list of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, label = kind(*args)
        key, ids, values = None, [], []

        def links() -> pa.RecordBatch:
            docs = np.array(ids, np.int64)
            heads = docs[label(values)] if len(docs) > 1 else docs
            other = docs != heads
            return pa.RecordBatch.from_arrays([pa.array(docs[other]), pa.array(heads[other])], names=["doc_id", "linked_id"])

        for batch in arrow_text.slices(batches, "content"):
            keys = zip(*(batch.column(c).to_pylist() for c in ("group", "block")))
            for now, doc, value in zip(keys, batch.column("known_id").to_pylist(), read(batch.column("content"))):
                if now != key and ids:
                    yield links()
                    ids, values = [], []
                key = now
                ids.append(doc)
                values.append(value)
        if ids:
            yield links()

    return run


def links_within(members: DataFrame, content: DataFrame, *compare) -> DataFrame:
    """``doc_id, linked_id``: links that connect all like documents of each group.

    ``members`` has ``group, doc_id, blocks``. A group of one block is compared at once. A
    larger one is cut into blocks twice, by different hashes, so that copies spread over
    all blocks find together. Only documents still apart from the largest part of their group
    then meet every block. So links grow with the documents, and contents are read
    two or three times, unless most of a large group is unlike.
    """

    def compared(rows: DataFrame) -> DataFrame:
        places = ["group", "block"]
        return rows.join(content, "doc_id").repartition(*places).sortWithinPartitions(*places, "known_id").mapInArrow(on_workers(_labelled, *compare), "doc_id long, linked_id long")

    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    twice = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array(own, F.col("blocks") + F.pmod(F.xxhash64("doc_id", F.lit(1)), "blocks")))
    links = compared(members.select("group", "doc_id", F.col("doc_id").alias("known_id"), F.explode(twice).alias("block"))).checkpoint()
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links

    parts = connected_components(links.union(links.select("linked_id", "linked_id")), "doc_id", "linked_id").select("doc_id", "component_id")
    known = large.join(parts, "doc_id", "left").withColumn("known_id", F.coalesce("component_id", "doc_id"))
    most = known.groupBy("group", "known_id").count().groupBy("group").agg(F.max_by("known_id", F.struct("count", "known_id")).alias("most_id"))
    everywhere = F.when(F.col("known_id") == F.col("most_id"), F.array(own)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return links.union(compared(known.join(most, "group").select("group", "doc_id", "known_id", F.explode(everywhere).alias("block"))))


def fewer_links(links: DataFrame) -> DataFrame:
    """``doc_id, linked_id`` links that connect the same documents as ``links`` do, without repeats.

    Each document keeps the link to the smallest id, and the others it was linked to get one to that id.
    Near copies share most of these, so a large group has few links more than documents.
    """
    ends = links.groupBy("doc_id").agg(F.min("linked_id").alias("least_id"), F.collect_set("linked_id").alias("ends"))
    return ends.select(F.explode(F.array_union(F.array("doc_id"), F.array_remove("ends", F.col("least_id")))).alias("doc_id"), F.col("least_id").alias("linked_id")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = 2_000_000, block_members: int = 8_192) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents with like shingle sets.

    Two documents are linked when ``percent`` % of the distinct shingles found
    in either are in both; ``component_id`` is the smallest ``doc_id`` that links
    lead to. A text shorter than a shingle is one shingle; a text without words,
    or null, is linked with nothing and is its own component. Rows that repeat a
    ``doc_id`` are returned as often as they come; a null ``doc_id`` never links
    and has a null component. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(on_workers(_sketches, words), _SKETCH).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    unique = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min(F.struct("doc_id", "bits", "bands")).alias("least"))
        .select(*same, F.col("least.doc_id").alias("first_id"), "least.bits", "least.bands")
        .checkpoint()
    )

    rows = unique.select("first_id", F.explode("bands").alias("band"))
    heads = rows.groupBy("band").agg(F.min("first_id").alias("head_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = rows.join(heads, "band").where("first_id <> head_id").groupBy("first_id", "head_id").agg(F.collect_list("band").alias("shared"))
    bits = unique.select("first_id", "bits")
    # Sets as like as asked differ by at most 1 - percent / 100 in their similarity to a third.
    # So whoever is this close to the smallest id is like none that was found unlike it;
    # 0.3 is about six standard deviations of the estimate.
    least = percent / 200
    close = least + (1 - percent / 100) + 0.3
    compared = (
        pairs.join(bits, "first_id")
        .join(bits.select(F.col("first_id").alias("head_id"), F.col("bits").alias("head_bits")), "head_id")
        .withColumn("estimate", _estimate("bits", "head_bits"))
        .select("first_id", "head_id", "estimate", F.when(F.col("estimate") < close, F.col("shared")).alias("shared"))
        .checkpoint()
    )
    like = compared.where(F.col("estimate") >= least).select(F.col("first_id").alias("doc_id"), F.col("head_id").alias("linked_id"))
    # Where all are like the smallest id, they are candidates already.
    left = compared.select(F.col("first_id").alias("doc_id"), "estimate", F.explode("shared").alias("group"))
    buckets = left.groupBy("group").agg(F.count("*").alias("n"), F.count_if(F.col("estimate") < least).alias("strangers"))
    buckets = buckets.where("n > 1 and strangers > 0").select("group", F.ceil(F.col("n") / block_members).alias("blocks"))
    packed = bits.select(F.col("first_id").alias("doc_id"), F.unhex(F.concat(*(F.lpad(F.hex(F.col("bits")[i]), 16, "0") for i in range(MINIMA // 32)))).alias("content"))
    others = links_within(left.join(buckets, "group").select("group", "doc_id", "blocks"), packed, _likes, least)
    edges = fewer_links(like.union(others)).checkpoint()
    candidates = connected_components(edges.union(edges.select("linked_id", "linked_id")), "doc_id", "linked_id").select("doc_id", F.col("component_id").alias("group"))

    sized = candidates.join(unique.select(F.col("first_id").alias("doc_id"), "n_shingles"), "doc_id")
    blocks = sized.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("content"))
    linked = links_within(sized.join(blocks, "group").select("group", "doc_id", "blocks"), texts, shared_shingles, words, percent)
    components = connected_components(linked.union(linked.select("linked_id", "linked_id")), "doc_id", "linked_id").select(F.col("doc_id").alias("first_id"), "component_id")

    found = unique.select(*same, "first_id").join(components, "first_id", "left")
    found = found.select(*same, F.coalesce("component_id", "first_id").alias("component_id"))
    return sketches.select("doc_id", *same).join(found, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
