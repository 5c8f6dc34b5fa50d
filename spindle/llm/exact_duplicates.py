"""Exact duplicates by salted digests, comparing whole texts wherever groups merge.

Equal texts first merge inside each task, then those of one digest and salt, then
the winners of all salts. Only digests with more rows than a task's fair share get
more than one salt; there are at most as many of them as tasks, so the table of
their salts can go to every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.session import ensure_checkpoint_dir


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one blank; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` of every row.

    Texts are equal when they are identical after ``normalised``. ``keep_id`` is the
    smallest ``doc_id`` among the equal ones and ``kept`` marks its row. Null and
    empty texts are equal. A row without ``doc_id`` counts in its group and is
    never kept; rows that repeat a ``doc_id`` are all returned. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text").cast("string")).alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    digests = texts.select("doc_id", "digest").checkpoint()

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fair = max(1, digests.count() // tasks)
    hot = digests.groupBy("digest").agg(F.ceil(F.count("*") / fair).alias("salts")).where("salts > 1")
    salted = texts.join(F.broadcast(hot), "digest", "left").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.coalesce("salts", F.lit(1))))
    merged = salted.groupBy("digest", "salts", "salt", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))

    # A text with one salt is final; only the winners of several salts carry their content on.
    several = F.col("salts").isNotNull()
    winners = merged.select("digest", F.when(several, F.col("content")).alias("content"), F.when(~several, F.col("keep_id")).alias("single"), "keep_id", "n")
    groups = winners.groupBy("digest", "content", "single").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size")).drop("content", "single").checkpoint()

    clashes = groups.groupBy("digest").count().where("count > 1").select("digest")
    if clashes.isEmpty():
        found = digests.join(groups, "digest")
    else:
        # Different texts with one digest: tell them apart by the text of the row that stays.
        kept_texts = texts.select(F.col("doc_id").alias("keep_id"), F.col("content").alias("kept_content")).join(groups.join(clashes, "digest", "left_semi"), "keep_id")
        apart = texts.join(kept_texts, (texts["digest"] == kept_texts["digest"]) & (F.col("content") == F.col("kept_content"))).select("doc_id", texts["digest"], "keep_id", "group_size")
        found = digests.join(clashes, "digest", "left_anti").join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size").unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "digest")
