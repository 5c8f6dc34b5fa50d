import re

import pytest

from spindle.llm.leaked_tests import with_leaks, without_leaks

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_hand(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = re.findall(WORD, lower(text))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        text = lower(text)
        places = [m.span() for m in re.finditer(WORD, text)]
        words = [text[a:b] for a, b in places]
        hit, held = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    held |= windows[tuple(words[i : i + n])]
        spans = [(places[i][0], places[next(j for j in range(i, len(words) + 1) if j not in hit) - 1][1]) for i in sorted(hit) if i - 1 not in hit]
        out.append((doc_id, len(words), len(hit), sorted(str(x) for x in held if x is not None), spans))
    return sorted(out, key=str)


def found(docs, items, **options):
    rows = with_leaks(docs, items, **options).select("doc_id", "leak.*").collect()
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, [tuple(s) for s in r.spans]) for r in rows), key=str)


@pytest.fixture(scope="module")
def odd_items(spark):
    """Made-up items: short, empty and repeated ones, one without an id, and one with letters beyond ASCII."""
    rows = [
        (1, "Two, THREE!"), (2, ""), (3, None), (4, " - "), (None, "four five"), (10, "lonely"), (9, "Lonely?"),
        (5, "vital naïve café 東京 endoftext"), (6, " ".join(f"word{i} runs{i}" for i in range(20, 29))),
        (6, " ".join(f"word{i} runs{i}" for i in range(24, 31))), (7, "nowhere to be found"),
    ]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("part_bytes", [1 << 20, 50])
def test_leaks_match_comparing_all_windows(odd_docs, odd_items, part_bytes):
    docs = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    items = [tuple(r) for r in odd_items.collect()]
    assert found(odd_docs, odd_items, part_bytes=part_bytes) == by_hand(docs, items)


def test_benchmark_in_documents(spark, data_root):
    docs, items = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    wanted = by_hand([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert any(hits for _, _, hits, _, _ in wanted)
    assert found(docs, items) == wanted


def test_removing_passages_and_documents(spark, odd_items):
    rows = [(1, "so one two three, and on"), (2, "Two three"), (3, None), (4, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_leaks(docs, odd_items).collect())) == [(1, "so one , and on"), (3, None), (4, "clean")]
    assert sorted(r.doc_id for r in without_leaks(docs, odd_items, most=0).collect()) == [3, 4]


def test_no_documents_or_items(no_docs, odd_docs, odd_items):
    assert with_leaks(no_docs, odd_items).count() == 0
    assert with_leaks(odd_docs, odd_items.where("item_id < 0")).where("leak.n_hit > 0").count() == 0
