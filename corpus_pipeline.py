"""From raw documents to token digests of a clean, mixed corpus, in five stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables. Its result is written as Parquet and read again
for the next, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import bpe_encoding, exact_duplicates, mixing, near_duplicates, queries, toxicity
from spindle.session import new_work_dir
from spindle.sources.files import with_row_number


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own each, and its column; a ``doc_id`` may be missing or repeated.

    A number never depends on how a later read splits the files: it is made of the row's file
    and its place there. Only documents that don't come straight from Parquet files are written
    with their numbers, below the shared folder, and read again.
    """
    row = next(name for name in ("_row" + "_" * i for i in range(len(docs.columns) + 1)) if name not in docs.columns)
    try:
        return with_row_number(docs, row), row
    except AnalysisException:
        path = new_work_dir(docs.sparkSession, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), row


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the severity model doesn't call toxic."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    model = toxicity.train(docs, labels)
    return toxicity.without_toxic(docs, model)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    numbered, row = _numbered(docs)
    kept = exact_duplicates.exact_duplicates(numbered.withColumn("doc_id", F.col(row))).where("kept").select(F.col("doc_id").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    numbered, row = _numbered(docs)
    kept = near_duplicates.near_duplicates(numbered.withColumn("doc_id", F.col(row))).where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole copy; once if it has no words."""
    numbered, row = _numbered(docs)
    mix = mixing.mix_sources(numbered.withColumn("doc_id", F.col(row)), queries.MIX_WEIGHTS)
    times = F.when(F.col("size") > 0, F.round(F.try_divide("taken", "size"))).otherwise(1).cast("int")
    copies = mix.select(F.col("doc_id").alias(row), F.explode(F.array_repeat(F.lit(True), times)))
    return numbered.join(copies, row).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token counts and digests of the mixed documents."""
    return bpe_encoding.round_trip_digests(docs, queries.word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
