import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from spindle.llm import bpe_encoding, token_counts, word_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def bpe(path):
    return word_bpe.load(word_bpe.read_vocabulary(path))


def random_texts():
    dice = random.Random(7)
    alphabets = ["ab", "aein th", "abcdefghijklmnopqrstuvwxyz", "a'st re", "éÉüß$%&!?0123 ", "ΣσİЖ東 a"]
    return ["".join(dice.choice(dice.choice(alphabets)) for _ in range(dice.choice([1, 7, 60, 700]))) for _ in range(300)] + [
        "".join(dice.choice(a) for _ in range(dice.choice([3, 40, 900]))) for a in alphabets for _ in range(60)
    ]


def test_encoding_is_the_librarys(bpe, library):
    encoder, counter = bpe_encoding.Encoder(bpe), token_counts.PrefixCounter(bpe)
    for text in random_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text) == ids
        assert sum(counter.counts(text)) == len(ids)
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("leaf", [1, 3, 16])
def test_joined_halves_give_the_tokens_of_the_whole(bpe, leaf):
    dice = random.Random(leaf)
    for size in (2, 17, 100, 1000):
        run = "".join(dice.choice("aeinrst") for _ in range(size))
        assert [t.id for t in bpe_encoding.encode_run(bpe, run, leaf)] == [t.id for t in bpe.final.tokenize(run)]


def test_every_prefix_has_its_count(bpe, library):
    counter = token_counts.PrefixCounter(bpe)
    word = "internationalisationsabcxyzthth"
    assert counter.prefix_counts(word) == [len(library.encode(word[:n], add_special_tokens=False).ids) for n in range(len(word) + 1)]


def test_fitting_prefix_is_the_longest(bpe, library):
    counter = token_counts.PrefixCounter(bpe)
    text = "Counting tokens isn't hard; unfathomably long words are: antidisestablishmentarianism."
    sizes = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
    for budget in range(1, sizes[-1]):
        cut = counter.fitting(text, counter.counts(text), budget)
        assert sizes[cut] <= budget and sizes[min(cut + 1, len(text))] >= budget


@pytest.mark.parametrize("text", ["“Curly” quotes — and dashes… don’t end Counting", "Счёт слов и 東京の tokens e\u0301tude ﬁn", "a <|endoftext|> b<|startoftext|>c — d"])
def test_every_script_has_a_fitting_prefix(bpe, library, text):
    counter = token_counts.PrefixCounter(bpe)
    assert len(bpe.starts(text)) == len(bpe.words(text))
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    words = [*bpe.starts(text), len(text)]
    for budget in range(1, size(text)):
        cut = counter.fitting(text, counter.counts(text), budget)
        assert size(text[:cut]) <= budget < size(text[: next(w for w in words if w > cut)])


def test_tables_with_odd_rows(odd_docs, no_docs, path, library):
    texts = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=str)
    ids = [(i, library.encode(t, add_special_tokens=False).ids) for i, t in texts]
    digests = bpe_encoding.round_trip_digests(odd_docs, path).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(i, len(x), sha(" ".join(map(str, x))), sha(library.decode(x, skip_special_tokens=False))) for i, x in ids]
    assert sorted(map(tuple, digests), key=str) == sorted(expected, key=str)

    decoded = bpe_encoding.decode(bpe_encoding.encode(odd_docs, path), path)
    assert sorted(((r.doc_id, r.token_ids) for r in decoded.collect()), key=str) == sorted(ids, key=str)
    assert decoded.drop("decoded", "token_ids").columns == odd_docs.drop("token_ids").columns

    counts = token_counts.token_counts(odd_docs, path, budget=3).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.n_bytes, r.over_limit) for r in counts), key=str) == sorted(
        ((i, len(x), len(t.encode()), len(x) > 3) for (i, x), (_, t) in zip(ids, texts)), key=str
    )
    for operator in (bpe_encoding.encode, bpe_encoding.round_trip_digests, token_counts.token_counts):
        assert operator(no_docs, path).count() == 0
