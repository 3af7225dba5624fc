"""Token ids and exact token counts of whole texts.

Both tokenizers here work word by word, so each distinct word is encoded once
per worker and looked up after that.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from unicodedata import normalize

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words a worker remembers; further new words are encoded each time they occur.
REMEMBERED = 900_000
# The same for token ids, which take more room.
REMEMBERED_IDS = 250_000
# Lengths of the word beginnings, in bytes, whose count tables are kept.
STEMS = (8, 5)
# str.split() ends a word at these, tokenizers' white space does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")

# Marks that never share a token with a letter before them.
_MARKS = ".,;:!?*#$%&|"


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of white-space-free words, as little-endian 32-bit numbers.

    For tokenizers that drop white space and never join tokens across it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            # One run of letters is one word to the model; its normaliser and splitter would change no more.
            ids = _packed([t.id for t in self.model.tokenize(word.lower())])
        elif (core := word.rstrip(_MARKS)) != word and core and core[-1].lower()[-1].isalpha():
            ids = self[core] + self[word[len(core) :]]
        elif (low := normalize("NFC", word).lower()).isalpha() and "Σ" not in word:
            ids = _packed([t.id for t in self.model.tokenize(low.encode().decode("latin-1").translate(self.letters))])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) < REMEMBERED_IDS and len(word) < 200:
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        text = text or ""
        if any(c in text for c in _SEPARATORS):
            return self.__missing__(text)
        return b"".join(map(self.__getitem__, text.split()))


class _SpacedTotals(dict):
    """Token counts of pieces of text that follow a space."""

    def __init__(self, counts: PrefixCounts):
        self.counts = counts

    def __missing__(self, part: str) -> int:
        core = part.rstrip(_MARKS)
        if part.isalpha():
            total = self.counts.word(" " + part)[-1]
        elif core != part and core.isalpha():
            total = self[core] + self.counts._word_total(part[len(core) :])
        else:
            total = self.counts._count(" " + part)
        if len(self) < REMEMBERED and len(part) < 200:
            self[part] = total
        return total


class PrefixCounts:
    """Exact token counts at every prefix of a text, by dynamic programming.

    A byte-pair encoding is right exactly when each two neighbouring tokens
    encode to themselves.  So the encoding of a word's prefix is the encoding
    of a shorter prefix plus one token, and that token is the only one whose
    pair with the token before it holds.  One pass from left to right gives the
    last token and the count at every byte, and no prefix is encoded again.
    """

    SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    # A space with text on both sides always begins a new word.
    GAP, SPACE = re.compile(r"(?<=\S) (?=\S)"), re.compile(" ")
    RUNS = re.compile(r"\s\s|\A\s|\s\Z")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.vocabulary = frozenset(model["model"]["vocab"])
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(merges)}
        self.endings = frozenset(t[i:] for t in self.vocabulary for i in range(len(t)))
        self.letters = _byte_letters()
        special = [t["content"] for t in model["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.pairs: dict[tuple[str, str], bool] = {}
        self.stems: dict[str, tuple[list, list]] = {}
        self.words: dict[str, int] = {}
        self.totals = _SpacedTotals(self)

    def _pair_holds(self, left: str, right: str) -> bool:
        """Whether merging the letters of both gives back these two tokens."""
        parts = [*left, *right]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right] and (left, right) not in self.ranks

    def word(self, word: str) -> list[int]:
        """Token counts at each byte of one word, from 0 bytes on."""
        letters = word.encode().decode("latin-1").translate(self.letters)
        # Words share their beginnings, and so the tables of those.
        for stem in STEMS:
            if known := self.stems.get(letters[:stem]):
                counts, last = known[0].copy(), known[1].copy()
                break
        else:
            counts, last = [0], [""]
        pairs = self.pairs
        for end in range(len(counts), len(letters) + 1):
            start = end - 1
            while (token := letters[start:end]) in self.endings:
                if token in self.vocabulary:
                    if not start:
                        break
                    if (holds := pairs.get(pair := (last[start], token))) is None:
                        holds = self._pair_holds(*pair)
                        if len(pairs) < REMEMBERED:
                            pairs[pair] = holds
                    if holds:
                        break
                start -= 1
            counts.append(counts[start] + 1)
            last.append(token)
            if end in STEMS and len(self.stems) < REMEMBERED // 4:
                self.stems[letters[:end]] = counts.copy(), last.copy()
        return counts

    def _word_total(self, word: str) -> int:
        if (total := self.words.get(word)) is None:
            total = self.word(word)[-1]
            if len(self.words) < REMEMBERED and len(word) < 200:
                self.words[word] = total
        return total

    def _count(self, text: str) -> int:
        return sum(map(self._word_total, self.SPLIT.findall(text)))

    def _plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        first, *rest = (self.GAP if self.RUNS.search(text) else self.SPACE).split(text)
        return self._count(first) + sum(map(self.totals.__getitem__, rest))

    def total(self, text: str | None) -> int:
        """Tokens of the whole text; special strings count as one token."""
        if not text:
            return 0
        plain = self.special.split(text) if self.special else [text]
        return len(plain) - 1 + sum(self._plain(p) for p in plain if p)

    def table(self, text: str | None) -> np.ndarray:
        """Token counts at every byte prefix of the text, from 0 bytes on.

        A word cut by the prefix counts as that part of the word; a special
        string counts once whole.
        """
        counts, at = [0], 0
        for match in [*(self.special.finditer(text or "") if self.special else ()), None]:
            for word in self.SPLIT.findall((text or "")[at : match.start() if match else None]):
                counts += [counts[-1] + c for c in self.word(word)[1:]]
            if match:
                counts += [counts[-1]] * (len(match[0].encode()) - 1) + [counts[-1] + 1]
                at = match.end()
        return np.array(counts, "i8")

    def cut(self, text: str | None, budget: int) -> str:
        """The longest prefix, in whole characters, of at most ``budget`` tokens."""
        text = text or ""
        ends = [0, *accumulate(len(c.encode()) for c in text)]
        fits = np.flatnonzero(self.table(text)[ends] <= budget)
        return text[: int(fits[-1])]


@cache
def word_ids(path: str) -> WordIds:
    """The worker's own table.  Callers drop it at the end of their task, or its
    memory is lost to the worker's later tasks."""
    return WordIds(path)


@cache
def prefix_counts(path: str) -> PrefixCounts:
    """The worker's own tables, kept from task to task."""
    return PrefixCounts(path)


def token_counts(df: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer`` is the path of a byte-level BPE in tokenizers' JSON format.
    Returns the key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, one
    row per row of ``df``; a null or empty text has 0 bytes and tokens.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = prefix_counts(tokenizer)
        for texts in batches:
            yield pd.Series([counts.total(t) for t in texts], dtype="int64")

    slim = df.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return slim.select("id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens")).select(
        F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def cut_to_budget(df: DataFrame, tokenizer: str, budget: int, text: str = "text") -> DataFrame:
    """Cut column ``text`` to its longest prefix of at most ``budget`` tokens;
    null texts become empty."""

    @F.pandas_udf("string")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = prefix_counts(tokenizer)
        for texts in batches:
            yield pd.Series([counts.cut(t, budget) for t in texts], dtype="object")

    return df.withColumn(text, cut(F.col(text)))
