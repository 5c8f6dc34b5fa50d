import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spindle.llm import hard_negatives as mining


def by_hand(rows, is_anchor):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, a in whole:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in whole if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(i, -n) for n, i, other in ranked if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            out += [(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet")
    return rows.select("vec_id", F.when(F.col("vec_id") % 7 == 0, 3).otherwise(F.col("label")).alias("label"), F.col("embedding").alias("vector"))


@pytest.mark.parametrize("block", [20_000, 3])
def test_negatives_match_scoring_all_rows(vectors, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    found = sorted(map(tuple, mining.hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()))
    assert found and found == by_hand([tuple(r) for r in vectors.collect()], lambda i: i % 50 == 0)


def test_odd_vectors(spark):
    # Made-up vectors: nulls, odd numbers, ties, other lengths, and labels with few or no other rows.
    rows = [(i, i % 3, [i % 5 / 4, 0.5, -i % 7 / 8]) for i in range(60)]
    rows += [(100, None, [1.0]), (101, 1, None), (102, 1, [1.0, None]), (103, 1, [math.nan]), (104, 1, [math.inf]), (105, 9, [0.5, 1.0]), (106, 2, []), (None, 1, [1.0])]
    docs = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").withColumn("score", F.lit("clash"))
    found = sorted(map(tuple, mining.hard_negatives(docs, F.col("vec_id") % 15 == 0).collect()))
    assert found and found == by_hand(rows, lambda i: i % 15 == 0)


def test_no_vectors(vectors):
    assert mining.hard_negatives(vectors.where("vec_id < 0"), F.col("vec_id") % 50 == 0).count() == 0


def test_table_lookups_give_inner_products():
    values, anchors = [[3, 0, -4, 7, 1, 1, 1, 2, 9], [0] * 9], [[1, -2, 3, -4, 5, -6, 7, -8, 9]]
    import numpy as np

    packed = mining.bit_planes(np.array(values) + 4, 4)
    found = mining.scores(packed, mining.subset_sums(np.array(anchors)), -4, np.array(anchors).sum(axis=1))
    assert found.tolist() == [[sum(x * y for x, y in zip(v, anchors[0]))] for v in values]


def test_first_keeps_ties_by_id():
    counts = defaultdict(int)
    import numpy as np

    score = np.array([5, 7, 5, 7, 5, 5, 5, 5, 5, 1])
    ids = np.arange(10)[::-1].copy()
    counts.update(zip(ids[mining._first(ids, score, 2)].tolist(), (1, 2)))
    assert dict(counts) == {6: 1, 8: 2}
