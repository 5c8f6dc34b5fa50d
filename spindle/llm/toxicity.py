"""Severity of toxic text by cumulative-link ordinal regression on the words it holds.

One weight per word serves all grades; the grades differ only in the threshold
that a text's sum of weights must pass. Labels say toxic or not; toxic samples
are graded by how many of the words typical of toxic texts they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm import arrow_text
from spindle.llm.workers import on_workers
from spindle.session import ensure_checkpoint_dir

#: Grades beyond 0, "not toxic".
GRADES = 3
#: Bytes of the word stems that count as features beside whole words, for languages that bend their words.
STEMS = (4, 5, 6, 7)


@dataclass(frozen=True)
class SeverityModel:
    """Hashes of the known words and stems in ascending order, their weights, and the grades' thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int, penalty: float = 0.2, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that make the grades of the samples most likely.

    Sample ``rows[i]`` has feature ``columns[i]``. The chance of grade k or more is
    the logistic function of the sample's sum of weights less threshold k.
    """
    n = len(grades)
    parameters = np.concatenate([np.zeros(n_features), [2.0], np.zeros(GRADES - 1)])
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, gaps = parameters[:n_features], parameters[n_features:]
        thresholds = np.cumsum([gaps[0], *np.exp(gaps[1:])])
        score = np.bincount(rows, weights[columns], minlength=n)
        reached = np.column_stack([np.ones(n), _sigmoid(score[:, None] - thresholds), np.zeros(n)])
        slope = reached * (1 - reached)
        at = np.arange(n)
        chance = np.maximum(reached[at, grades] - reached[at, grades + 1], 1e-9)
        pull = (slope[at, grades] - slope[at, grades + 1]) / chance
        gradient = np.zeros_like(parameters)
        gradient[:n_features] = np.bincount(columns, pull[rows], minlength=n_features) - penalty * weights
        towards = np.zeros((n, GRADES + 2))
        towards[at, grades] -= slope[at, grades] / chance
        towards[at, grades + 1] += slope[at, grades + 1] / chance
        by_threshold = towards[:, 1:-1].sum(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient[n_features] = later[0]
        gradient[n_features + 1 :] = later[1:] * np.exp(gaps[1:]) - gaps[1:]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        parameters = parameters + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    gaps = parameters[n_features:]
    return parameters[:n_features], np.cumsum([gaps[0], *np.exp(gaps[1:])])


def _word_sets():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches):
            hashes, bounds = _features(batch.column("text"))
            sets = [np.unique(hashes[:, a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            gist = [int(s.min()) if len(s) else None for s in arrow_text.shingle_sets(batch.column("text"), 5)]
            gist = pa.array([g - (1 << 63) if g is not None else None for g in gist], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), gist, pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "toxic", "gist", "words"])

    return run


#: ASCII characters that aren't part of a word turn into blanks; letters of other scripts stay.
_TO_LETTERS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def _letters_only(texts: pa.Array) -> pa.Array:
    """The texts with ASCII punctuation blanked, so that "word," counts as "word"."""
    data, bounds = arrow_text.utf8(texts)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(_TO_LETTERS[data].tobytes())])


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word a column of hashes, of the whole word and of its stems; and where rows begin."""
    texts = _letters_only(texts)
    whole, bounds = arrow_text.word_hashes(texts)
    stems = [arrow_text.word_hashes(texts, n)[0] + np.uint64(n) for n in STEMS]
    return np.array([whole, *stems]), bounds


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, known_words: int = 1_000) -> SeverityModel:
    """Fit a model on about ``sample_rows`` labelled documents, drawn by a hash of their id.

    Of documents alike enough to share the smallest hash of their word runs, one
    counts, so a copied text doesn't make its own words look toxic. The
    ``known_words`` words and stems that lean most to toxic documents get a weight; they must occur
    in 1 % of these. Without toxic labels the model calls nothing toxic.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("long").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The sample's ids are bounded by sample_rows, so they can go to every task.
    found = texts.join(F.broadcast(drawn), "doc_id").mapInArrow(on_workers(_word_sets), "doc_id long, toxic long, gist long, words array<long>")
    samples = found.where("gist is not null").groupBy("gist").agg(F.min(F.struct("doc_id", "toxic", "words")).alias("first")).select("first.*").checkpoint()

    n_toxic, n_clean = samples.select(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    nothing = SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(GRADES, 40.0))
    if not n_toxic or not n_clean:
        return nothing
    counts = samples.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("bad"), F.count_if(F.col("toxic") <= 0).alias("good"))
    expected = (F.col("bad") + F.col("good")) * (n_toxic / (n_toxic + n_clean))
    leaning = counts.where(F.col("bad") >= max(2, n_toxic / 100)).withColumn("lean", (F.col("bad") - expected) / F.sqrt(expected))
    chosen = leaning.where("lean > 3").orderBy(F.desc("lean"), "word").limit(known_words).select("word", "bad", "good").collect()
    if not chosen:
        return nothing
    words = np.sort(np.array([r.word for r in chosen], np.int64).view(np.uint64))
    held = F.array_intersect("words", F.lit(words.view(np.int64).tolist()))
    data = samples.select("toxic", held.alias("held")).toArrow()
    sizes = np.array([len(x) for x in data["held"].to_pylist()])
    columns = np.searchsorted(words, np.array([w for x in data["held"].to_pylist() for w in x], np.int64).view(np.uint64))
    toxic = np.array(data["toxic"].to_pylist()) > 0
    # Words hardly found in clean documents tell how strong a toxic one is.
    strong = {r.word for r in chosen if r.bad > 9 * r.good * n_toxic / n_clean}
    strength = np.array([len(strong.intersection(x)) for x in data["held"].to_pylist()])
    steps = np.quantile(strength[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + (strength[:, None] > steps).sum(axis=1), 0)
    weights, thresholds = fit_cumulative_link(np.repeat(np.arange(len(sizes)), sizes), columns, grades, len(words))
    return SeverityModel(words, weights, thresholds)


def _grades(model: SeverityModel, texts: pa.Array) -> np.ndarray:
    """For each text, the chance of grade 1 or more, 2 or more, and so on."""
    hashes, bounds = _features(texts)
    score = np.zeros(len(texts))
    if len(model.words):
        place = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        hits = np.nonzero(model.words[place] == hashes)
        row = np.searchsorted(bounds, hits[1], "right") - 1
        row, word = np.divmod(np.unique(row * len(model.words) + place[hits]), len(model.words))
        score = np.bincount(row, model.weights[word], minlength=len(texts))
    return _sigmoid(score[:, None] - model.thresholds)


def _score(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches):
            reached = _grades(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(reached.sum(axis=1)), pa.array((reached >= 0.5).sum(axis=1).astype(np.int32)), pa.array(reached[:, 0] >= 0.5)],
                names=["doc_id", "severity", "grade", "toxic"],
            )

    return run


def _keep(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches):
            yield batch.filter(pa.array(_grades(model, batch.column("text"))[:, 0] < 0.5))

    return run


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, severity, grade, toxic`` of every whole text.

    ``severity`` is the expected grade from 0 to 3, ``grade`` the highest one at least
    as likely as not, ``toxic`` whether that is above 0. A null or empty text is
    scored as one without known words. All rows are returned, also those that
    repeat or lack a ``doc_id``; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(on_workers(_score, model), "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` that ``severity`` doesn't call toxic, with all columns, in one pass."""
    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(on_workers(_keep, model), docs.schema)
