import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_their_promises(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base).checkpoint()
        assert kept.columns == docs.columns, name
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left and left <= ids
        assert name == "source mix" or len(left) == kept.count()
        docs, ids = kept, left
    final = corpus_pipeline.encode_tokens(spark, docs, base)
    assert final.count() == docs.count()


def test_stages_accept_no_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet").where(F.col("doc_id") < 0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0


def test_documents_without_an_id_or_with_a_repeated_one_stay(spark, tmp_path):
    # Made-up texts: 40 of their own, each twice.
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(40)] * 2
    rows = [(None if i % 2 else 7, text, "a") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for number, stage in enumerate((corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources)):
        docs.repartition(5).write.parquet(f"{tmp_path}/{number}")
        docs = stage(spark, spark.read.parquet(f"{tmp_path}/{number}"), "")
        found = [r.text for r in docs.collect()]
        assert len(found) == 40 if number < 2 else 59 <= len(found) <= 61
        assert number == 2 or set(found) == set(texts)


@pytest.mark.parametrize("table", ["odd", "odd_docs"])
def test_odd_documents_pass_all_stages(spark, data_root, odd_docs, tmp_path, table):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet") if table == "odd" else odd_docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, f"{data_root}/odd").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert 0 < docs.count() <= 2 * before


def test_no_text_is_lost_when_files_are_split_anew(spark, tmp_path):
    # Made-up texts of their own, in files that Spark splits by its parallelism.
    texts = spark.range(2000).select("id", F.concat_ws(" ", *(F.concat(F.lit("w"), F.xxhash64("id", F.lit(i))) for i in range(9))).alias("text"))
    texts.select(F.col("id").alias("doc_id"), "text", F.lit("a").alias("source")).coalesce(3).write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/in")
    for stage, least in ((corpus_pipeline.drop_exact_duplicates, 2000), (corpus_pipeline.drop_near_duplicates, 2000), (corpus_pipeline.mix_sources, 1950)):
        try:
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
            kept = stage(spark, spark.read.parquet(f"{tmp_path}/in"), "")
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
            assert kept.select("text").distinct().count() >= least
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_documents_from_files_are_not_copied_to_number_them(spark, tmp_path, monkeypatch):
    # Made-up texts, each twice.
    texts = spark.range(200).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 9), x -> hash(id % 100, x))) text", "'a' source")
    texts.repartition(3).write.parquet(f"{tmp_path}/in")
    monkeypatch.setattr(corpus_pipeline, "new_work_dir", lambda *_: pytest.fail("a copy is written"))
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates):
        assert stage(spark, spark.read.parquet(f"{tmp_path}/in"), "").count() == 100
