import hashlib
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindle.llm import arrow_text, near_duplicates as near
from spindle.llm.exact_duplicates import exact_duplicates
from spindle.llm.near_duplicates import BAND_ROWS, linked_labels, links_within, minima, near_duplicates, shared_shingles
from spindle.operators.graph import connected_components


def exact_by_hand(docs):
    groups = {}
    for row in docs.select("doc_id", "text").collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(row.doc_id)
    out = []
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def near_by_hand(docs, words, percent=80):
    sets = {}
    for row in docs.where("doc_id is not null").select("doc_id", "text").collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(found)} if 0 < len(found) < words else set(zip(*(found[i:] for i in range(words))))
    label = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_exact_duplicates_match_grouping_by_text(request, table):
    docs = request.getfixturevalue(table)
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == exact_by_hand(docs)


def test_exact_duplicates_hold_when_different_texts_share_a_digest(documents):
    found = exact_duplicates(documents, lambda text: F.substring(F.sha2(text, 256), 1, 1))
    assert sorted((r[:4] for r in found.collect()), key=str) == [r[:4] for r in exact_by_hand(documents)]


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_comparing_all_pairs(request, table, words):
    docs = request.getfixturevalue(table)
    found = near_duplicates(docs, words).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == near_by_hand(docs, words)
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_near_duplicates_in_blocks_give_the_same_groups(documents):
    whole, cut = near_duplicates(documents, 2), near_duplicates(documents, 2, block_shingles=300, block_members=2)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, cut.collect()))


def test_near_copies_meet_though_strangers_lead_their_buckets(spark):
    # Made-up words. Each stranger holds just the words behind one band of the two copies.
    words = [f"word{i}" for i in range(40)]
    values = np.array([minima(next(arrow_text.shingle_sets(pa.array([w]), 1))) for w in words])
    strangers = [" ".join({words[i] for i in band}) for band in values.argmin(axis=0).reshape(-1, BAND_ROWS)]
    texts = [*strangers, " ".join(words), " ".join(words + ["more"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 1).collect()}
    assert found == near_by_hand(docs, 1) and found[len(texts) - 1][1] == len(texts) - 2


def test_links_and_contents_grow_with_a_group_of_copies(spark):
    # Made-up copies of one text, each with a word of its own and one of ten others.
    counts = []
    for n in (200, 400):
        texts = [(i, " ".join(f"w{j}" for j in range(30)) + f" own{i} of{i % 10}") for i in range(n)]
        content = spark.createDataFrame(texts, "doc_id long, content string")
        members = content.select(F.lit(0).cast("long").alias("group"), "doc_id", F.lit(n // 20).cast("long").alias("blocks"))
        links = links_within(members, content, shared_shingles, 1, 80).collect()
        label = list(range(n))
        for link in links:
            old, new = label[link.doc_id], label[link.linked_id]
            label = [new if x == old else x for x in label]
        assert len(set(label)) == 1
        counts.append(len(links))
    assert counts[1] <= 2.2 * counts[0] <= 2.2 * 2 * 200


def test_linked_labels_follow_chains():
    steps = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 40, 2)] + [np.arange(900, 920, dtype=np.uint64)]
    assert linked_labels(steps, 80).tolist() == [0] * 20 + [20]


def test_empty_tables(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0


def test_a_large_group_needs_few_links(spark):
    # 500 documents that are each linked with the same 30 others, and two apart from them.
    links = spark.range(30, 530).selectExpr("id doc_id", "explode(sequence(0L, 29L)) linked_id").union(spark.sql("select 901L, 900L"))
    fewer = near.fewer_links(links)
    assert fewer.count() == 500 + 29 + 1
    found = connected_components(fewer.union(fewer.select("linked_id", "linked_id")), "doc_id", "linked_id").collect()
    assert {(r.component_id, r.component_size) for r in found} == {(0, 530), (900, 2)}
