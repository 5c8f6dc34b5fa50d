"""Exact token counts at every prefix of a text, by dynamic programming over prefixes.

The encoding of a longer prefix is that of some shorter one plus one token, and
that token is the only one ending there which may follow the shorter prefix's
last token. So one pass over a word gives the count at each of its prefixes, and
questions on truncation and budgets need no further encoding.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm import arrow_text, word_bpe
from spindle.llm.workers import on_workers

#: Words whose count a worker keeps, and pairs of tokens; each takes up to 100 MB.
KEPT = 500_000


class PrefixCounter:
    """Counts tokens of words and texts, keeping the counts of words seen before."""

    def __init__(self, bpe: word_bpe.WordBpe):
        self.bpe = bpe
        end = bpe.suffix
        self._inner = {i: t for t, i in bpe.vocab.items() if not t.endswith(end)}
        self._final = {t.removesuffix(end): i for t, i in bpe.vocab.items() if t.endswith(end)}
        self._longest = max(map(len, self._final))
        self._ending = ahocorasick.Automaton()
        for i, token in self._inner.items():
            self._ending.add_word(token, (len(token), i))
        self._ending.make_automaton()
        self._pairs: dict[int, bool] = {}
        self._words: dict[str, int] = {}

    def _may_follow(self, key: int, before: int, token: str, token_id: int, final: bool) -> bool:
        """Whether two tokens stay two when their joint text is encoded."""
        model = self.bpe.final if final else self.bpe.inner
        apart = [t.id for t in model.tokenize(self._inner[before] + token)] == [before, token_id]
        if len(self._pairs) >= KEPT:
            self._pairs.clear()
        self._pairs[key] = apart
        return apart

    def _prefixes(self, word: str) -> tuple[list[int], list[int]]:
        """For each length from 0, the last token and the count of tokens if the word goes on."""
        last, counts, pairs = [-1] * (len(word) + 1), [0] * (len(word) + 1), self._pairs
        for at, (size, token) in self._ending.iter(word):
            if last[at + 1] < 0:
                start = at + 1 - size
                before = last[start]
                key = before << 21 | token << 1
                if start == 0 or pairs.get(key, None) or key not in pairs and self._may_follow(key, before, word[start : at + 1], token, False):
                    last[at + 1] = token
                    counts[at + 1] = counts[start] + 1
        return last, counts

    def _ended(self, word: str, last: list[int], counts: list[int]) -> int:
        """The count if the word ends, from the prefixes that its last token may follow."""
        pairs = self._pairs
        for start in range(max(0, len(word) - self._longest), len(word)):
            token = self._final.get(word[start:])
            if token is not None:
                before = last[start]
                key = before << 21 | token << 1 | 1
                if start == 0 or pairs.get(key, None) or key not in pairs and self._may_follow(key, before, word[start:], token, True):
                    return counts[start] + 1
        raise ValueError(f"the vocabulary lacks a letter of {word[:80]!r}")

    def prefix_counts(self, word: str) -> list[int]:
        """For each length from 0, the tokens of the word if it ended there."""
        last, counts = self._prefixes(word)
        return [0, *(self._ended(word[:end], last, counts) for end in range(1, len(word) + 1))]

    def _word(self, word: str | int) -> int:
        if isinstance(word, int):
            return 1
        count = self._words.get(word)
        if count is None:
            letters = self.bpe.letters(word)
            count = self._ended(letters, *self._prefixes(letters))
            if len(self._words) >= KEPT:
                self._words.clear()
            if len(word) <= 64:
                self._words[word] = count
        return count

    def counts(self, text: str) -> list[int]:
        """The tokens of each word of a text."""
        words = self.bpe.words(text)
        found = list(map(self._words.get, words))
        if None in found:
            found = [self._word(w) if n is None else n for w, n in zip(words, found)]
        return found

    def fitting(self, text: str, counts: list[int], budget: int) -> int:
        """Code points of the longest prefix that encodes to at most ``budget`` tokens.

        It ends before the word that exceeds the budget if that isn't plain ASCII.
        """
        totals = list(accumulate(counts))
        whole = bisect_right(totals, budget)
        if whole == len(counts):
            return len(text)
        starts = self.bpe.starts(text)
        room = budget - (totals[whole - 1] if whole else 0)
        word = text[starts[whole] : starts[whole + 1] if whole + 1 < len(starts) else len(text)].lower()
        if word.isascii() and not self.bpe.has_special(word):
            inside = max(n for n, count in enumerate(self.prefix_counts(self.bpe.words(word)[0])) if count <= room)
        else:
            inside = 0
        while sum(self.counts(word[:inside])) > room:  # a cut apostrophe may part from its letters
            inside -= 1
        return starts[whole] + inside


_counters: dict[int, PrefixCounter] = {}


def _counter(vocabulary: str) -> PrefixCounter:
    bpe = word_bpe.load(vocabulary)
    if id(bpe) not in _counters:
        _counters.clear()
        _counters[id(bpe)] = PrefixCounter(bpe)
    return _counters[id(bpe)]


def _count(vocabulary: str, budget: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in arrow_text.slices(batches):
            totals, fits = [], []
            for text in batch.column("text").to_pylist():
                counts = counter.counts(text or "")
                totals.append(sum(counts))
                fits.append(counter.fitting(text, counts, budget) if totals[-1] > budget else len(text or ""))
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(totals, pa.int64()), pa.array([n > budget for n in totals]), pa.array(fits, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    return run


def token_counts(docs: DataFrame, vocabulary_path: str, budget: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fitting_chars`` of every whole text.

    ``over_limit`` says whether the text has more than ``budget`` tokens and
    ``fitting_chars`` how many of its code points can stay: the longest prefix within
    the budget, or one that ends before the word if that word isn't plain ASCII.
    Null texts count as empty. All rows are returned, also those that repeat or lack a
    ``doc_id``; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        on_workers(_count, word_bpe.read_vocabulary(vocabulary_path), budget),
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long",
    )
