"""Main text of web pages: the article without the furniture around it.

The suffixes of the word streams of all of a host's pages are brought in order by
their first words, spread over many tasks. Suffixes that begin alike stand together; where
they come from more than one page, what they begin with is boilerplate. The runs left are
the text. Pages that mark their article or main part are then checked by that mark: what
articles share is put back, and what stands around them goes.

Most suffixes begin like no other, so the order is made in two steps. Each suffix is
first known by the least hash among the short runs in its first words, which neighbours
mostly share. Only suffixes known by a hash that several pages hold are ordered in full.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm import arrow_text
from spindle.llm.workers import on_workers
from spindle.session import ensure_checkpoint_dir

#: Words that two pages of a host must share in a row for these to be boilerplate.
REPEATED_WORDS = 16
#: Words in the short runs whose least hash stands for a suffix.
_SHORT_RUN = 5
#: Size of the bit maps that spare rows without repeats a shuffle. A full map costs time, never a result.
_MAP_BITS = 1 << 27

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|button|object|audio|video|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_ARTICLE = re.compile(r"<(?:article|main)[\s>]", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr td th".split())
_FURNITURE = frozenset("nav header footer aside form dialog menu head".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark furniture.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo promotion related"
    " replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


#: How surely an element is furniture: by a word in a name, by its tag or a whole name, or as it is never shown.
_LIKELY, _SURE, _UNSEEN = 1, 2, 3


def _furniture(tag: str, attributes: str, in_article: bool) -> int:
    """How surely an element is furniture, or 0. Inside the article only whole names count, and no heading's id."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    if tag not in ("html", "body", "main", "article") and ("hidden" in found or found.get("aria-hidden") == "true"):
        return _UNSEEN
    if tag in _FURNITURE:
        return 0 if tag == "header" and in_article else _SURE
    if not found or tag in ("html", "body", "main", "article"):
        return 0
    names = " ".join(found.get(k, "") for k in ("class", "id", "role") if not (k == "id" and in_article and tag in _HEADINGS))
    if not _MARKS.isdisjoint(names.lower().split()):
        return _SURE
    words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    return 0 if in_article or _MARKS.isdisjoint(words) else _LIKELY


def page_blocks(page: str, shown: int = _LIKELY) -> tuple[list[str], list[str]]:
    """Blocks of text inside the page's articles or main part, and all blocks outside furniture.

    A block ends where a paragraph, heading, list item or the like starts or ends.
    Elements that are never closed end with the element around them. An article shows
    inside furniture that is only likely to be such, or in any if the page has no other.
    """
    marked: list[str] = []
    every: list[str] = []
    text: list[str] = []
    stack: list[tuple[str, int, bool]] = []  # tag, how surely inside furniture, inside the article
    hidden, inside = 0, False

    def close() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            every.append(block)
            if inside:
                marked.append(block)

    at = 0
    for m in _MARKUP.finditer(page):
        if not hidden:
            text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        elif tag in ("br", "td", "th"):
            text.append(" ")
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                if any(t not in _INLINE for t, _, _ in stack[depth:]):
                    close()
                del stack[depth:]
        elif tag not in _VOID and not m[4].endswith("/"):
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                stack.pop()
                hidden, inside = stack[-1][1:] if stack else (0, False)
            opens = not inside and tag in ("article", "main")
            around = 0 if opens and hidden <= shown else hidden
            stack.append((tag, max(around, _furniture(tag, m[4], inside)), inside or opens and not around))
        hidden, inside = stack[-1][1:] if stack else (0, False)
    if not hidden:
        text.append(page[at:])
    close()
    if not marked and shown < _SURE and _ARTICLE.search(page):
        return page_blocks(page, _SURE)
    return marked, every


def _suffixes(pages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of each page that have ``REPEATED_WORDS`` words.

    For each, a hash of these words, the least hash of the short runs in them, the page's
    row, and the place of its first word. Hashes differ from host to host.
    """
    hashes, bounds = arrow_text.word_hashes(pa.array(["\n".join(page_blocks(x)[1]) for x in pages.column("html").to_pylist()], pa.string()))
    hosts = arrow_text.mix(pages.column("host").to_numpy().view(np.uint64))
    row = np.repeat(np.arange(pages.num_rows), np.diff(bounds))
    count = max(0, len(hashes) - REPEATED_WORDS + 1)
    whole = np.flatnonzero(np.arange(count) + REPEATED_WORDS <= bounds[row[:count] + 1])
    begins = hashes
    for i in range(1, REPEATED_WORDS):
        begins = arrow_text.mix(begins[: len(hashes) - i] * np.uint64(0x9E3779B97F4A7C15) + hashes[i:])
        if i == _SHORT_RUN - 1:
            short = begins
    least = short[:count]
    for i in range(1, REPEATED_WORDS - _SHORT_RUN + 1):
        least = np.minimum(least, short[i : count + i])
    row = row[whole]
    return begins[whole] ^ hosts[row], arrow_text.mix(least[whole] ^ hosts[row]), row, whole - bounds[row]


def _groups(least: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where suffixes next to each other on a page stop sharing their least hash."""
    return np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])][: len(least)])


def _held(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values' bits are set in a map."""
    at = values.view(np.uint64) % np.uint64(_MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _opened(packed: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed.value), np.uint8)


def _bit_map(values: DataFrame) -> Broadcast:
    """A map of ``_MAP_BITS`` bits with those of the only column's values set, packed for all workers."""
    bit = F.col(values.columns[0]).bitwiseAND(F.lit(_MAP_BITS - 1))
    bits = values.select((bit / 32768).cast("int").alias("part"), (bit % 32768).alias("bit")).repartition("part")
    found = np.zeros((_MAP_BITS // 32768, 4096), np.uint8)
    for part in bits.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        found[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return values.sparkSession.sparkContext.broadcast(zlib.compress(found.tobytes(), 1))


def _least_hashes():
    """The least hashes of each page's suffixes. 40 bits of them and 32 of the page's key are enough to find candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches, "html"):
            _, least, row, _ = _suffixes(batch)
            first = _groups(least, row)
            pages = batch.column("key").to_numpy().astype(np.int32)[row[first]]
            yield pa.RecordBatch.from_arrays([pa.array((least[first] >> np.uint64(24)).view(np.int64)), pa.array(pages)], names=["least", "page"])

    return run


def _candidates(shared: Broadcast):
    """Suffixes whose least hash is in the map ``shared``, those next to each other in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _opened(shared)
        for batch in arrow_text.slices(batches, "html"):
            begins, least, row, at = _suffixes(batch)
            kept = np.flatnonzero(_held(bits, least >> np.uint64(24)))
            begins, least, row, at = begins[kept], least[kept], row[kept], at[kept]
            # A gap between two suffixes parts them too.
            first = np.union1d(_groups(least, row), np.flatnonzero(np.diff(at) != 1) + 1).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(kept)].astype(np.int32)), pa.array(begins.view(np.int64)))
            pages = batch.column("key").take(pa.array(row[first]))
            yield pa.RecordBatch.from_arrays([pa.array(least[first].view(np.int64)), pages, pa.array(at[first].astype(np.int32)), lists], names=["least", "key", "at", "begins"])

    return run


def without_runs(page: str, starts: list[int], length: int) -> str:
    """A page's blocks, given a line each, without the runs of ``length`` words at ``starts``; empty ones go."""
    covered, kept, at = set(), [], 0
    for start in starts:
        covered.update(range(start, start + length))
    for block in page.split("\n") if page else ():
        words = block.split(" ")
        left = [w for i, w in enumerate(words, at) if i not in covered]
        at += len(words)
        if left:
            kept.append(" ".join(left))
    return "\n\n".join(kept)


def page_text(page: str, starts: list[int]) -> tuple[str, int]:
    """A page's text, given where runs begin that other pages hold, and the number of words in these runs.

    The runs go, unless the page marks its article: then all of the article stays, and nothing else.
    """
    marked, every = page_blocks(page)
    repeated = len({i for start in starts for i in range(start, start + REPEATED_WORDS)})
    return "\n\n".join(marked) if marked else without_runs("\n".join(every), starts, REPEATED_WORDS), repeated


def _pages_with_runs(runs: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _opened(runs)
        for batch in batches:
            yield batch.filter(pa.array(_held(bits, batch.column("key").to_numpy())))

    return run


def _texts(runs: Broadcast | None = None):
    """Texts of pages with their runs, or of those without any, which aren't in the map ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _opened(runs) if runs else None
        for batch in batches:
            if runs:
                batch = batch.filter(pa.array(~_held(bits, batch.column("key").to_numpy())))
            for part in arrow_text.slices([batch], "html"):
                starts = [()] * part.num_rows if runs else part.column("starts").to_pylist()
                found = [page_text(x, s or ()) for x, s in zip(part.column("html").to_pylist(), starts)]
                texts, repeated = pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts, repeated], names=["page_id", "url", "text", "repeated_words"])

    return run


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, repeated_words`` of every page: its main text, blocks parted by an empty line.

    Character references are decoded and white space inside a block becomes one
    blank. The text is empty if the page has none or is null. ``repeated_words`` counts
    the page's words in runs that other pages of the host hold too; they stay in
    a marked article and go elsewhere. Rows that repeat or lack a ``page_id`` are returned
    like any other, and equal rows count as one page; other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(*(F.col(c).cast(t).alias(c) for c, t in (("page_id", "long"), ("url", "string"), ("html", "string"))))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    rows = rows.withColumn("html", F.coalesce("html", F.lit(""))).withColumns({"host": F.xxhash64(host), "key": F.xxhash64("page_id", "url", "html")})
    several = F.min("page") < F.max("page")

    least = rows.select("html", "host", "key").mapInArrow(on_workers(_least_hashes), "least long, page int").repartition("least")
    shared = _bit_map(least.groupBy("least").agg(several.alias("several")).where("several").select("least"))

    suffixes = rows.select("html", "host", "key").mapInArrow(on_workers(_candidates, shared), "least long, key long, at int, begins array<long>").repartition("least")
    suffixes = suffixes.select("least", "key", "at", F.posexplode("begins").alias("next", "begin"))
    alike = Window.partitionBy("least", "begin")
    repeated = suffixes.withColumn("several", F.min("key").over(alike) < F.max("key").over(alike)).where("several")
    runs = repeated.groupBy("key").agg(F.collect_set(F.col("at") + F.col("next")).alias("starts")).checkpoint()
    shared.unpersist()

    with_runs = _bit_map(runs.select("key"))
    rows = rows.drop("host")
    schema = "page_id long, url string, text string, repeated_words long"
    others = rows.mapInArrow(on_workers(_texts, with_runs), schema)
    return others.union(rows.mapInArrow(on_workers(_pages_with_runs, with_runs), rows.schema).join(runs, "key", "left").mapInArrow(on_workers(_texts), schema))
