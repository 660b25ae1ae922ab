"""Counting BPE tokens with array operations."""

from __future__ import annotations

import json
import pickle
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from costbook.llm.staging import to_executors

NEVER = np.iinfo(np.int64).max
REMEMBERED = 200_000  # counts of pre-tokens that a worker keeps
CHARS = 1 << 22  # characters split before their new pre-tokens are merged
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


class BpeCounter:
    """Number of tokens that a byte-pair vocabulary with word ends gives a text.

    Built from the text of a ``tokenizers`` JSON file whose normaliser is NFC,
    white space and lower case, and whose pre-tokeniser splits by a pattern
    and works on bytes. Special tokens in a text count as one token each.
    """

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        pattern = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        kinds = {kind: _ranges(kind) for kind in "LN"}
        newer = _newer(kinds)
        self.pattern, self.common_pattern, self.rare = _explicit(pattern, kinds), _common(pattern), _rare() | newer
        lower = normalizers.Lowercase()
        self.newer_lower = str.maketrans({c: lower.normalize_str(c) for c in newer})
        self.special = "|".join(re.escape(token["content"]) for token in tokenizer["added_tokens"])
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in _byte_letters()])
        self.last = np.array([vocab[c + suffix] for c in _byte_letters()])
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.size = len(vocab)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        made = np.array([vocab[a + b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; null has none."""
        special, pattern, common = map(re.compile, (self.special, self.pattern, self.common_pattern))
        counts, held, chars = [], [], 0
        for text in texts:
            text, specials = special.subn("\n", text or "")
            text = _normalised(text)
            if self.rare.isdisjoint(text):
                held.append((specials, common.findall(text)))
            else:
                held.append((specials, pattern.findall(text.translate(self.newer_lower))))
            chars += len(text)
            if chars > CHARS:
                counts += self._summed(held)
                held, chars = [], 0
        return counts + self._summed(held)

    def _summed(self, texts: list[tuple[int, list[str]]]) -> list[int]:
        words = set().union(*(words for _, words in texts))
        if len(self.known) > REMEMBERED:
            self.known = {}
        if new := list(words.difference(self.known)):
            self.known.update(zip(new, self.merged_lengths([word.encode() for word in new]).tolist()))
        return [specials + sum(map(self.known.__getitem__, words)) for specials, words in texts]

    def merged_lengths(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each word after all merges.

        The words lie end to end in one array of symbols. Each round finds
        every word's lowest-rank pair and merges all its occurrences in that
        word, from the left; words without a known pair leave the array.
        """
        lengths = np.array([len(word) for word in words])
        left = lengths.copy()
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        while len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where((self.keys[at] == keys) & (word[:-1] == word[1:]), self.ranks[at], NEVER)
            rank = np.append(rank, NEVER)  # the last symbol starts no pair
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            merge = (rank == np.repeat(lowest, sizes)) & (rank != NEVER)
            # of overlapping pairs (a a a) every second one merges
            place = np.arange(len(merge))
            run = place - np.maximum.accumulate(np.where(merge, -1, place))
            merge &= run % 2 == 1
            firsts = np.flatnonzero(merge)
            symbols[firsts] = self.made[at[firsts]]
            left -= np.bincount(word[firsts], minlength=len(left))
            keep = np.repeat(lowest != NEVER, sizes)
            keep[firsts + 1] = False
            symbols, word = symbols[keep], word[keep]
        return left


def _ranges(kind: str) -> list[tuple[int, int]]:
    """First and last code point of every run of letters (``L``) or numbers (``N``), as the tokenizer library sees them."""
    every = "".join(chr(i) for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000)
    runs = pre_tokenizers.Split(Regex(rf"\p{{{kind}}}+"), "removed", invert=True).pre_tokenize_str(every)
    return [(ord(run[0]), ord(run[-1])) for run, _ in runs]


def _newer(kinds: dict[str, list[tuple[int, int]]]) -> frozenset[str]:
    """Letters and numbers of the library's Unicode version that Python's doesn't know yet."""
    known = (chr(i) for ranges in kinds.values() for first, last in ranges for i in range(first, last + 1))
    return frozenset(c for c in known if unicodedata.category(c) == "Cn")


def _explicit(pattern: str, kinds: dict[str, list[tuple[int, int]]]) -> str:
    """``pattern`` with the characters of letters, numbers and white space spelt out as ranges."""
    for kind, ranges in kinds.items():
        pattern = pattern.replace(f"\\p{{{kind}}}", "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in ranges))
    return pattern.replace("\\s", WHITE_SPACE)


def _common(pattern: str) -> str:
    """A faster form of ``pattern`` that holds for texts without the characters of ``_rare``."""
    faster = {r"[\p{L}]": r"[^\W\d_]", r"[\p{N}]": r"\d", r"[^\s\p{L}\p{N}]": r"(?:[^\s\w]|_)"}
    for slow, fast in faster.items():
        pattern = pattern.replace(slow, fast)
    return pattern


def _rare() -> frozenset[str]:
    """Numbers that aren't decimal digits, and separators that Python alone takes for white space."""
    return frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("No", "Nl") or "\x1c" <= c <= "\x1f")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints, else the next one from U+0100."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


def _normalised(text: str) -> str:
    if text.isascii():
        return text.lower()
    # a capital sigma becomes the same small letter wherever it stands
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text; null counts as empty.

    ``tokenizer_json`` is the path of the tokenizer's file on the machine that
    starts the job; its merges, whose number the file fixes, go to the
    executors as a broadcast.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        shared = to_executors(docs.sparkSession, BpeCounter(file.read()))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = pickle.loads(shared.value)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    tokens = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return tokens.withColumn("over_limit", F.col("n_tokens") > limit)
