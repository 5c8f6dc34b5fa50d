"""Every query over a whole folder of tables, compared with plain Python over the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from spindle.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows(df):
    found = df.collect()
    by_id = {r.doc_id: r for r in found}
    assert len(by_id) == len(found)
    return by_id


def test_source_mix(spark, folder, texts):
    found = rows(queries.source_mix(spark, folder))
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {i: r["size"] for i, r in found.items()} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, r in found.items():
        sizes[source[i]] += r["size"]
        taken[source[i]] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    assert all(r.source_size == sizes[source[i]] and abs(taken[source[i]] - r.target) <= 2 for i, r in found.items())
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= 2 * len(sizes)


def test_duplicate_texts(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    wanted = {i: (min(ids), len(ids), i == min(ids), sha(text)) for text, ids in groups.items() for i in ids}
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in rows(queries.duplicate_texts(spark, folder)).items()} == wanted


def test_tokens(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    digests = rows(queries.token_round_trip(spark, folder))
    assert {i: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for i, r in digests.items()} == {
        i: (len(x), sha(" ".join(map(str, x))), sha(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()
    }
    counts = rows(queries.document_tokens(spark, folder))
    assert {i: (r.n_bytes, r.n_tokens, r.over_limit) for i, r in counts.items()} == {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in texts.items()}


def test_secret_scan(spark, folder, texts):
    forms = [
        ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    for i, r in rows(queries.secret_scan(spark, folder)).items():
        spans = sorted((m.start(), k, m.end(), name) for k, (name, p, g, least) in enumerate(forms) for m in p.finditer(texts[i]) if len(m[g]) >= least)
        base = [f"{name}:{a}:{b}" for a, _, b, name in spans]
        kinds = Counter(name for *_, name in spans)
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (kinds["assign"], kinds["access"], kinds["hex"], sha(",".join(base)))
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == base


def test_toxic_severity(spark, folder, texts):
    found = rows(queries.toxic_severity(spark, folder))
    assert found.keys() == texts.keys()


def test_balanced_shards(spark, folder, texts):
    found = rows(queries.balanced_shards(spark, folder))
    assert {i: (r["size"], r.text_crc32) for i, r in found.items()} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    shards = defaultdict(list)
    for r in found.values():
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(8)) and all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    total = sum(r["size"] for r in found.values())
    assert all(abs(sum(r["size"] for r in s) - total / 8) <= max(0.05 * total / 8, max(r["size"] for r in found.values())) for s in shards.values())


def test_page_texts(spark, folder):
    """The given pages hold their text in paragraphs and headings of the article."""
    pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = queries.page_texts(spark, folder).collect()
    assert Counter(r.page_id for r in found) == Counter(pages.keys())
    for r in found:
        assert r.n_chars == len(r.text) and r.url == pages[r.page_id].url
        assert not re.search(r"<(script|style|nav|p|div)\b", r.text) and bool(r.text) == ("<article" in (pages[r.page_id].html or "") or "<main" in (pages[r.page_id].html or ""))
