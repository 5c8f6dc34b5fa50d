import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindle.llm import fingerprints, mixing, secrets, sharding, toxicity
from spindle.llm.main_text import main_text, page_blocks, without_runs


def wanted_words(sizes, weights, share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        rest = share * sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        total = sum(weight[s] for s in free)
        over = {s: most * sizes[s] for s in free if rest * weight[s] / total > most * sizes[s]}
        if not over:
            return fixed | {s: rest * weight[s] / total for s in free}
        fixed |= over


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_mix_gives_each_source_its_words(request, table):
    docs = request.getfixturevalue(table)
    mix = mixing.mix_sources(docs, [3, 1, 2]).collect()
    sizes, taken = Counter(), Counter()
    for row in mix:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
    wanted = wanted_words(sizes, [3, 1, 2])
    block = sum(wanted.values()) / 50_000
    for row in mix:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(wanted[row.source])
        assert abs(taken[row.source] - row.target) <= 2 * block + 1
    again = mixing.mix_sources(docs.repartition(5), [3, 1, 2]).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))


def test_any_stretch_of_the_mix_keeps_the_weights(spark):
    targets = spark.createDataFrame([("a", 600.0), ("b", 300.0), ("c", 100.0)], "source string, target double")
    quotas = mixing.block_quotas(targets, blocks=800, shards=8).collect()
    assert {(q.source, q.shard): q.quota for q in quotas} == pytest.approx({(s, i): n for s, n in (("a", 60), ("b", 30), ("c", 10)) for i in range(8)}, abs=1)


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_shards_take_their_blocks_of_each_source(request, table):
    docs = request.getfixturevalue(table)
    quotas, found = {}, Counter()
    mix = mixing.mix_sources(docs, [3, 1, 2], block_words=50, shards=4)
    for q in mixing.block_quotas(mix.select("source", "target").distinct(), shards=4, block_words=50).collect():
        quotas[q.source, q.shard] = q.quota * q.block_words
    for row in mix.collect():
        times = [0] * row["size"]
        for part in row.parts:
            found[row.source, part.shard] += part.words
            for word in range(part.start, part.start + part.words):
                times[word] += 1
        assert sum(times) == row.taken and max(times, default=0) <= 2
    assert found and all(abs(found[key] - quotas.get(key, 0)) <= 51 for key in {*found, *quotas})


def test_quotas_are_those_of_ranking_every_quotient(spark):
    sizes = [float(n) for n in (700, 130, 61, 60, 9, 9, 3, 1, 1, 1)]
    targets = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, target double")
    for blocks in (4, 97, 975):
        ranked = sorted((-n / (2 * k + 1), f"s{i}", k) for i, n in enumerate(sizes) for k in range(blocks))[:blocks]
        places = Counter((source, at * 3 // blocks) for at, (_, source, _) in enumerate(ranked))
        assert {(q.source, q.shard): q.quota for q in mixing.block_quotas(targets, blocks, 3).collect() if q.quota} == places


def test_small_sources_keep_their_words_beside_a_large_one(spark):
    sizes = {"large": 300_000} | {f"host{i}": 1 + i for i in range(4)}
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, n int").withColumn("text", F.expr("repeat('word ', n)"))
    taken = {r.source: r.taken for r in mixing.mix_sources(docs, [1]).collect()}
    assert all(taken[s] == 2 * n for s, n in sizes.items() if s != "large")


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_shards_are_even_and_slots_gapless(request, table):
    docs = request.getfixturevalue(table)
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == docs.count()
    slots, total = defaultdict(list), Counter()
    for row in rows:
        assert row["size"] == len((row.text or "").encode()) + 1
        slots[row.shard].append(row.slot)
        total[row.shard] += row["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(row["size"] for row in rows)
    assert all(abs(total[i] - sum(total.values()) / 4) <= 1.05 * largest for i in range(4))


def test_a_group_larger_than_a_shard_is_cut(spark):
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.concat(F.lit("t"), "id")).alias("text"))
    total = sharding.shard_by_bytes(copies).groupBy("shard").agg(F.sum("size")).collect()
    assert len(total) == 8 and max(r[1] for r in total) < 1.05 * min(r[1] for r in total)


def test_known_secrets_match_a_plain_search(documents, odd_docs):
    forms = [
        ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    # Made-up credentials.
    made = documents.sparkSession.createDataFrame([(1, "é TOKEN:token: abcdefg secret = 'hunter22' AKIA" + "Z9" * 9 + " " + "0af1" * 7 + " pass " + "token=" + "0af1" * 7)], "doc_id long, text string")
    ratios = secrets.train(secrets.labelled_strings(documents))
    for docs in (documents, odd_docs, made):
        texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
        expected = Counter()
        for (i, text), n in texts.items():
            spans = sorted((m.start(), k, m.end(), name) for k, (name, p, g, least) in enumerate(forms) for m in p.finditer(text) if len(m[g]) >= least)
            expected[i, tuple((a, b, name) for a, _, b, name in spans)] += n
        assert Counter((r.doc_id, tuple((b.start, b.end, b.kind) for b in r.base)) for r in secrets.find_secrets(docs, ratios).collect()) == expected


def test_random_strings_stand_out(spark, documents):
    ratios = secrets.train(secrets.labelled_strings(documents))
    # Made-up keys, then ordinary names.
    values = ["xK9pQ2vL8mN4rT7wZ1aB", "ghp_a8Fk2LmQ0xTz9VbN3cYw7PsR", "customer_account_identifier", "internationalisation"]
    rows = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate(values)], "doc_id long, text string")
    found = {r.doc_id: [(x.start, x.end) for x in r.random] for r in secrets.find_secrets(rows, ratios).collect()}
    assert found == {0: [(4, 24)], 1: [(4, 32)], 2: [], 3: []}


def test_models_find_keys_of_no_known_form(spark, documents):
    # Made-up keys and names, 200 of each.
    rng, names = random.Random(5), "account customer billing report internal service manager handler monthly archive".split()
    keys = ["".join(rng.choices(secrets.ALPHABET[: rng.choice((62, 64))], k=rng.randint(20, 44))) for _ in range(200)]
    plain = ["_".join(rng.choices(names, k=3)) + str(rng.randint(1, 99)) for _ in range(200)]
    rows = spark.createDataFrame([(i, f"use {v} here") for i, v in enumerate(keys + plain)], "doc_id long, text string")
    ratios = secrets.train(secrets.labelled_strings(documents))
    found = {r.doc_id for r in secrets.find_secrets(rows, ratios).where("size(random) > 0").collect()}
    assert len([i for i in found if i < 200]) >= 190 and not [i for i in found if i >= 200]


def test_a_run_of_a_million_characters_takes_seconds(spark, documents):
    ratios = secrets.train(secrets.labelled_strings(documents))
    docs = spark.createDataFrame([(1, "x" * 1_000_000), (2, "aB3/" * 250_000)], "doc_id long, text string")
    began = time.monotonic()
    assert secrets.find_secrets(docs, ratios).select("doc_id", F.size("random")).count() == 2
    assert len(secrets.find_secrets(docs, ratios).collect()) == 2
    assert time.monotonic() - began < 60


def test_severity_finds_held_out_toxic_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.severity(docs, model).join(labels.where(held_out).select("doc_id", F.col("toxic").alias("label")), "doc_id").toPandas()
    assert scored[scored.label == 1].toxic.mean() > 0.8
    assert scored[scored.label == 0].toxic.mean() < 0.005
    assert scored[scored.label == 1].severity.mean() > 10 * scored[scored.label == 0].severity.mean()
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == toxicity.severity(docs, model).where("not toxic").count()


def test_severity_without_labels_or_rows(odd_docs, no_docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic long")
    model = toxicity.train(odd_docs, none)
    assert toxicity.severity(odd_docs, model).where("not toxic").count() == odd_docs.count()
    assert toxicity.severity(no_docs, model).count() == 0


def test_thresholds_share_the_weights():
    dice = np.random.default_rng(3)
    held = dice.random((3000, 3)) < 0.5
    score = held @ np.array([4.0, 2.0, 0.0]) + dice.logistic(size=3000)
    grades = (score[:, None] > [1.0, 3.0, 5.0]).sum(axis=1)
    rows, columns = np.nonzero(held)
    weights, thresholds = toxicity.fit_cumulative_link(rows, columns, grades, 3)
    assert weights == pytest.approx([4, 2, 0], abs=0.4) and thresholds == pytest.approx([1, 3, 5], abs=0.4)


def test_anchors_depend_on_their_passage_alone():
    passage = np.frombuffer(b"a passage of some length that stands in two quite different texts", np.uint8)
    both = [np.concatenate([np.frombuffer(before, np.uint8), passage, np.frombuffer(after, np.uint8)]) for before, after in ((b"first " * 9, b" end"), (b"", b" another tail"))]
    shared = set(fingerprints.text_anchors(passage)[1].tolist())
    assert len(shared) > 3 and all(shared <= set(fingerprints.text_anchors(t)[1].tolist()) for t in both)


def test_passages_are_matched_by_position(spark):
    # Made-up texts of random words; the second holds two parts of the first, moved.
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    first, second, own = text(60), text(80), text(50)
    docs = spark.createDataFrame([(1, first + own + second), (2, second + " " + text(20) + first), (3, text(90)), (4, None)], "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (1, 9)], "doc_id long, other_id long")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    found = fingerprints.shared_passages(pairs, docs).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(1, 2)}
    assert all(texts[1][r.start : r.start + r.size] == texts[2][r.other_start : r.other_start + r.size] for r in found)
    assert len(found) == 2 and sum(r.size for r in found) > 0.9 * len(first + second)


def test_likeness_follows_the_shared_part(odd_docs, no_docs, documents):
    printed = fingerprints.with_fingerprints(odd_docs).toPandas().set_index("doc_id").fingerprint
    assert printed[4] == printed[5] == "" and printed[7] == printed[12] != ""
    half = documents.where("length(text) > 2000").withColumn("half", F.substring("text", 1, 1000))
    both = fingerprints.with_fingerprints(fingerprints.with_fingerprints(half), "half", "half_print")
    near = both.select(fingerprints.likeness(F.col("fingerprint"), F.col("fingerprint")).alias("same"), fingerprints.likeness(F.col("fingerprint"), F.col("half_print")).alias("part")).toPandas()
    assert (near.same == 1).all() and 0.1 < near.part.mean() < 0.7
    assert fingerprints.anchors(odd_docs).count() == odd_docs.count()
    assert fingerprints.with_fingerprints(no_docs).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice"><p>We use cookies</div>
<article class="post"><header><h1>A &amp; B</h1></header><p>One<br>two &eacute;t&eacute; <b>bold<p>Three
 four</p><aside>Read also</aside><div id="comments"><p>First!</p></div><form><input>Join</form><ul><li>x<li>y</ul></article>
<footer>&copy; me</footer>"""


def test_only_the_article_stays():
    assert page_blocks(PAGE)[0] == ["A & B", "One two été bold", "Three four", "x", "y"]


@pytest.mark.parametrize("around", ['div class="content-with-sidebar"', 'div id="search"', "form"])
def test_an_article_stays_whatever_its_surroundings_and_parts_are_called(around):
    article = '<article><div class="article-header"><p>Top</div><h2 id="related-work">Related work</h2><h2 id="search">Search</h2><p>Text<div class="related">More</div></article>'
    page = f"<nav>Menu</nav><{around}>{article}</{around.split()[0]}><div class='site-footer'>End</div>"
    assert page_blocks(page)[0] == ["Top", "Related work", "Search", "Text"]


def test_runs_leave_the_words_around_them():
    assert without_runs("a b c d\ne f\ng h i", [1, 2], 3) == "a\n\nf\n\ng h i"


@pytest.mark.parametrize("size", [10, 900])
def test_a_notice_on_ten_pages_goes_whatever_the_size_of_the_host(spark, size):
    # Made-up pages of one host.
    notice = " ".join(f"notice{i}" for i in range(20))
    rows = [(i, f"http://a.org/{i}", f"<div>own{i} words of page{i}</div>" + f"<p>{notice}</p>" * (i < 10)) for i in range(size)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"own{i} words of page{i}" for i in range(size)}


def test_marked_pages_show_what_a_host_repeats(spark):
    # Made-up pages: a notice stands around one article and on a page without any; two articles share a passage.
    notice, passage = (" ".join(f"{name}{i}" for i in range(20)) for name in ("notice", "passage"))
    rows = [
        (1, "http://a.org/1", f"<p>{notice}</p><article><p>first {passage}</article>"),
        (2, "http://a.org/2", f"<article><p>{passage} second</article>"),
        (3, "http://a.org/3", f"<p>{notice}</p><p>third"),
        (4, "http://b.org/1", f"<p>{notice}</p><p>fourth"),
    ]
    found = {r.page_id: (r.text, r.repeated_words) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: (f"first {passage}", 40), 2: (f"{passage} second", 20), 3: ("third", 20), 4: (f"{notice}\n\nfourth", 0)}


def test_repeated_runs_are_those_of_a_plain_search(spark):
    # Made-up pages of few different words, so that runs of all lengths repeat within and between pages.
    dice = random.Random(5)
    passages = [[f"w{dice.randrange(40)}" for _ in range(dice.randrange(5, 40))] for _ in range(12)]
    texts = [[w for _ in range(6) for w in dice.choice(passages) + [f"w{dice.randrange(40)}"] * dice.randrange(3)] for _ in range(30)]
    runs = [{tuple(t[i : i + 16]) for i in range(len(t) - 15)} for t in texts]
    expected = {}
    for n, text in enumerate(texts):
        others = set().union(*(r for m, r in enumerate(runs) if m != n and m % 3 == n % 3))
        gone = {j for i in range(len(text) - 15) if tuple(text[i : i + 16]) in others for j in range(i, i + 16)}
        expected[n] = (" ".join(w for i, w in enumerate(text) if i not in gone), len(gone))
    pages = spark.createDataFrame([(n, f"http://host{n % 3}.org/{n}", f"<p>{' '.join(t)}</p>") for n, t in enumerate(texts)], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.repeated_words) for r in main_text(pages).collect()} == expected


def test_pages_with_and_without_an_article(spark):
    menu = " ".join(f"item{i}" for i in range(20))
    rows = [(1, "http://a.org/1", PAGE), (2, "http://b.org/1", f"<div>{menu}</div><p>own words"), (3, "http://b.org/2", f"<div>{menu}</div><p>other words"), (4, None, None), (None, "x", ""), (5, None, "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found == {1: "A & B\n\nOne two été bold\n\nThree four\n\nx\n\ny", 2: "own words", 3: "other words", 4: "", None: "", 5: "plain"}
    assert main_text(pages.where("page_id < 0")).count() == 0


def test_empty_tables(no_docs):
    assert mixing.mix_sources(no_docs, [1]).count() == 0
    assert sharding.shard_by_bytes(no_docs).count() == 0
    assert secrets.find_secrets(no_docs, secrets.train(secrets.labelled_strings(no_docs))).count() == 0
