"""The operators over the tables in a folder, as ``query(spark, base_dir)``.

Each reads ``<base_dir>/<table>.parquet`` whole and returns one row per document
or page. Tokenizer files are taken from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import bpe_encoding, exact_duplicates, leaked_tests, main_text, mixing, near_duplicates, secrets, sharding, token_counts, toxicity

#: Weights that sources take in turn.
MIX_WEIGHTS = [3, 1, 2]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def word_vocabulary() -> str:
    """Path of the lower-case word vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"), MIX_WEIGHTS)


def duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, the one that stays of those with equal text."""
    return exact_duplicates.exact_duplicates(_table(spark, base_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text they decode to."""
    return bpe_encoding.round_trip_digests(_table(spark, base_dir, "documents"), word_vocabulary())


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in each document."""
    docs = _table(spark, base_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    # Forms come first among spans with one start; random strings overlap none of them.
    every = F.array_sort(F.concat(
        F.transform("base", lambda x, i: F.struct(x["start"].alias("start"), i.alias("place"), x["end"].alias("end"), x["kind"].alias("kind"))),
        F.transform("random", lambda x: F.struct(x["start"].alias("start"), F.lit(0).alias("place"), x["end"].alias("end"), x["kind"].alias("kind"))),
    ))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, lambda x: x == form)).cast("long").alias(f"n_{form}") for form, *_ in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined(every).alias("spans"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 2,048."""
    return token_counts.token_counts(_table(spark, base_dir, "documents"), word_vocabulary())


def toxic_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of each document's text, from a model fitted to the labels."""
    docs = _table(spark, base_dir, "documents")
    return toxicity.severity(docs, toxicity.train(docs, _table(spark, base_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, directly or through others."""
    groups = near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in eight shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, base_dir, "documents"))
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return placed.select("doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each page."""
    found = main_text.main_text(_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "repeated_words")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that stand inside a passage of the benchmark, and its items found there."""
    leak = F.col("leak")
    found = leaked_tests.with_leaks(_table(spark, base_dir, "documents").select("doc_id", "text"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", leak["n_words"].alias("n_words"), leak["n_hit"].alias("n_hit"), F.size(leak["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leak["item_ids"], ","), 256).alias("items_sha256"), (leak["n_hit"] > 0).alias("contaminated"),
    )
