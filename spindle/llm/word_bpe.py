"""Word-level byte-pair encoding with a ``tokenizers`` vocabulary file.

Handles files whose normaliser ends in lower case and drops white space, whose
split pattern cuts words, and whose merges mark a word's end with a suffix. A
word's tokens then depend on the word alone.
"""

from __future__ import annotations

import functools
import json
import re

import regex
from tokenizers import PreTokenizedString, Tokenizer
from tokenizers.models import BPE


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _latin_pattern(pattern: str) -> re.Pattern:
    """The split pattern with its classes spelt out for the first 256 characters.

    Runs of letters come first: they are most words, and nothing else starts with a letter.
    """
    latin = "".join(map(chr, range(256)))
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(name, "".join(map(re.escape, regex.findall(name, latin))))
    letters = "".join(regex.findall(r"\p{L}", latin))
    return re.compile(f"[{letters}]+|{pattern}")


class WordBpe:
    """A loaded vocabulary, which cuts texts into words and encodes these.

    ``final`` encodes a word or its end, ``inner`` a piece that the word goes on after.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        self.suffix = spec["model"]["end_of_word_suffix"]
        if steps != ["NFC", "Replace", "Lowercase"] or not self.suffix or spec["decoder"]:
            raise ValueError("the vocabulary is not one of lower-case words with an end mark")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocab = spec["model"]["vocab"]
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab().items()}
        self.final = self.tokenizer.model
        self.inner = BPE(vocab=self.vocab, merges=[tuple(m) for m in spec["model"]["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if not all(t.startswith("<") for t in self.special):
            raise ValueError("special tokens start with '<' in the vocabularies that this handles")
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._word = _latin_pattern(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})

    def words(self, text: str) -> list[str | int]:
        """The words of a text as they are normalised; special tokens as their ids."""
        if self.has_special(text):
            pieces = (x for x in self._special.split(text) if x)
            return [w for x in pieces for w in ([self.special[x]] if x in self.special else self.words(x))]
        if is_latin(text):
            return self._word.findall(text.lower())
        # Other scripts grow with each Unicode version; the library knows the vocabulary's own.
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def starts(self, text: str) -> list[int]:
        """Where each of the text's words starts in it."""
        if self.has_special(text):
            out, at = [], 0
            for piece in self._special.split(text):
                out += [at] if piece in self.special else [at + x for x in self.starts(piece)]
                at += len(piece)
            return out
        if is_latin(text):
            return [m.start() for m in self._word.finditer(text.lower())]
        split = PreTokenizedString(text)
        split.normalize(self.tokenizer.normalizer.normalize)
        self.tokenizer.pre_tokenizer.pre_tokenize(split)
        return [start for _, (start, _), _ in split.get_splits(offset_referential="original", offset_type="char")]

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by blanks, which is how a vocabulary without a decoder has it."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def has_special(self, text: str) -> bool:
        """Whether the text holds the string of a special token."""
        return "<" in text and bool(self._special.search(text))

    def letters(self, word: str) -> str:
        """A word as the vocabulary spells it, one letter for each of its bytes."""
        if word.isascii() and word.isprintable():
            return word
        return word.encode().decode("latin-1").translate(self._letters)


def is_latin(text: str) -> bool:
    """Whether all letters are among the first 256, which normalising changes one for one."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@functools.lru_cache(maxsize=2)
def load(vocabulary: str) -> WordBpe:
    """The vocabulary in a file's text, kept for later tasks of the same worker."""
    return WordBpe(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file on the machine that plans the job; workers get it with their tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
