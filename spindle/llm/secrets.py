"""Secrets in text: strings of known forms, and others that look random.

Two Markov models give the chance of each character after the one before: one of
random strings, one of ordinary identifiers. A string is a secret if the log of
its likelihood ratio, summed over its characters, is high enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Form, pattern, the group whose length counts, and its least length. Only the key
#: word of an assignment may be in either case. A run counts as a whole, so the
#: least length of the last two can stand in the pattern.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: What the models judge: long strings without blanks, in which they tell these characters apart.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_STATES = len(ALPHABET) + 1
_SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def _none(kind: str) -> Column:
    return F.array().cast(kind)


def _spans(text: Column, form: str, pattern: str, group: int, least: int) -> Column:
    """Matches as ``start, end, kind, value``, in code points; ``value`` is the group that counts.

    Starts follow from the lengths of the pieces between matches.
    """
    wholes = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    values = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(wholes)), wholes, values), lambda x: F.struct(x["0"].alias("gap"), F.length(x["1"]).alias("size"), x["2"].alias("value")))
    start = F.struct(F.lit(0).alias("at"), _none(_SPANS).alias("found"))

    def add(done: Column, x: Column) -> Column:
        at = done["at"] + x["gap"]
        span = F.struct(at.alias("start"), (at + x["size"]).alias("end"), F.lit(form).alias("kind"), x["value"].alias("value"))
        found = F.when(F.length(x["value"]) >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct((at + x["size"]).alias("at"), found.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(matches, start, add)["found"]).otherwise(_none(_SPANS))


def labelled_strings(docs: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """``value, random``: samples from about ``sample_rows`` documents, drawn by a hash of their text.

    Random strings are made from digests, as keys are: letters and digits, some with the signs
    of either base 64, 16 to 43 characters long. Strings of ten or more characters in the texts that
    have no known form are ordinary.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    drawn = docs.select(text.alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    key = lambda salt: F.translate(F.base64(F.unhex(F.sha2(F.concat("text", F.lit(salt)), 256))), "=", "")
    length = F.lit(16) + F.pmod(F.crc32(F.col("text").cast("binary")), F.lit(28)).cast("int")
    made = F.array(*(F.substring(F.translate(key(signs), "+/", signs), F.lit(1), length) for signs in ("+/", "_-", "")))
    random = drawn.select(F.explode(made).alias("value"), F.lit(True).alias("random"))
    rest = F.col("text")
    for _, pattern, _, _ in FORMS:
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = drawn.select(F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{10,}"), F.lit(0))).alias("value"), F.lit(False).alias("random"))
    return random.union(ordinary)


def _states(value: Column) -> Column:
    """Each character's place in the alphabet, from 1; 0 for any other."""
    return F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every transition, random to ordinary, from ``value, random`` samples.

    State 0 stands for the start of a string. To what is seen after a character, each model
    adds its characters' overall shares, so after a rare one it expects what is common elsewhere.
    Without samples of a kind all transitions are equally likely.
    """
    chain = samples.where(F.length("value") > 0).select("random", F.concat(F.array(F.lit(0)), _states(F.col("value"))).alias("chain"))
    pairs = F.transform(F.sequence(F.lit(1), F.size("chain") - 1), lambda i: F.get("chain", i - 1) * _STATES + F.get("chain", i))
    counts = {True: [0] * _STATES**2, False: [0] * _STATES**2}
    # At most two rows for each pair of characters.
    for row in chain.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    logs = {}
    for kind, seen in counts.items():
        shares = [(sum(seen[c::_STATES]) + 1) / (sum(seen) + _STATES) for c in range(_STATES)]
        totals = [sum(seen[i : i + _STATES]) for i in range(0, len(seen), _STATES)]
        logs[kind] = [math.log((n + _STATES * shares[i % _STATES]) / (totals[i // _STATES] + _STATES)) for i, n in enumerate(seen)]
    return [a - b for a, b in zip(logs[True], logs[False])]


def randomness(value: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string, random to ordinary."""
    table = F.split(F.lit(",".join(f"{r:.2f}" for r in ratios)), ",").cast("array<float>")
    start = F.struct(F.lit(0).alias("state"), F.lit(0.0).alias("sum"))

    def add(done: Column, state: Column) -> Column:
        return F.struct(state.alias("state"), (done["sum"] + F.get(table, done["state"] * _STATES + state)).alias("sum"))

    return F.aggregate(_states(value), start, add)["sum"]


def find_secrets(docs: DataFrame, ratios: list[float], least: float = 15.0) -> DataFrame:
    """``doc_id, base, random``: spans of known forms in each whole text, and of random strings.

    Spans are ``start, end, kind, value`` in code points, the end exclusive, by start
    and then by form as listed. Random strings score ``least`` or more and overlap no
    known form. A null or empty text has none. All rows are returned, also those that
    repeat or lack a ``doc_id``; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    place = F.lit([form[0] for form in FORMS])
    ranked = F.transform(F.concat(*(_spans(F.col("text"), *form) for form in FORMS)), lambda x: F.struct(x["start"].alias("start"), F.array_position(place, x["kind"]).alias("place"), x.alias("span")))
    based = rows.withColumn("base", F.transform(F.array_sort(ranked), lambda x: x["span"]))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    judged = based.withColumn("random", _spans(F.col("text"), "random", CANDIDATE, 0, 16))
    return judged.select("doc_id", "base", F.filter("random", lambda x: apart(x) & (randomness(x["value"], ratios) >= least)).alias("random"))
