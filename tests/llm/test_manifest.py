from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spindle.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def by_hand(rows, run=3):
    """Leaf, subroot, root and proof of each (doc_id, source, lang, n_chars, text), by following every path."""

    def climb(nodes):
        paths = {i: (i, []) for i in range(len(nodes))}
        while len(nodes) > 1:
            for i, (at, beside) in paths.items():
                first = at // run * run
                beside += [nodes[j] for j in range(first, min(first + run, len(nodes))) if j != at]
                paths[i] = at // run, beside
            nodes = [digest(*nodes[i : i + run]) for i in range(0, len(nodes), run)]
        return nodes[0], [beside for _, beside in paths.values()]

    sources = {}
    for row in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        sources.setdefault(row[1], []).append((row[0] is not None, row[0], leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops, below = zip(*(climb([leaf for *_, leaf in sorted(sources[s])]) for s in order))
    root, above = climb(list(tops))
    return sorted(
        (leaf, top, root, digest(*beside, *outer))
        for s, top, paths, outer in zip(order, tops, below, above)
        for (*_, leaf), beside in zip(sorted(sources[s]), paths)
    )


COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def found(docs, **options):
    return sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in manifest.merkle_manifest(docs, **options).collect())


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_manifest_matches_following_every_path(request, table):
    docs = request.getfixturevalue(table)
    assert found(docs) == by_hand([tuple(r[c] for c in COLUMNS) for r in docs.select(*COLUMNS).collect()])


def test_sources_of_many_blocks(spark):
    # Made-up rows; one source needs three levels of blocks once blocks are as small as here.
    size = manifest.BLOCK
    rows = [(i, "big" if i % 5 else None, None, i, "t") for i in range(3 * size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(7)
    assert found(docs) == by_hand(rows)


def test_changed_texts_miss_the_root(documents):
    received = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    rows = manifest.merkle_manifest(documents.withColumn("copy", received), "copy").select("doc_id", "verified", "folded_root", "root").collect()
    assert len(rows) == documents.count()
    assert all(r.verified == (r.doc_id % 3 != 0) == (r.folded_root == r.root) for r in rows)


def test_no_rows(no_docs):
    assert manifest.merkle_manifest(no_docs).count() == 0
