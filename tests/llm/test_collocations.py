"""Phrases per language, against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gridflow.llm import collocations


def _plain(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in phrases.items():
            held = any(len(q) > len(p) and 2 * b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in phrases.items())
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not held:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in several languages, with nulls, repeated rows and a pair that many words follow."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abCdé\x1cß", k=rng.randint(1, 3))) for _ in range(40)]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    def text():
        return "".join(w + rng.choice(marks) for w in rng.choices(words, [1 / (i + 1) for i in range(40)], k=rng.randint(0, 200)))
    rows = [(rng.choice(["en", "en", "de", None, ""]), text()) for _ in range(150)]
    return [*rows, ("en", None), (None, ""), ("xx", "one two"), *[rows[0]] * 12, *(("en", f"user ID w{i} x{i} user") for i in range(90))]


@pytest.mark.parametrize("longest, block", [(3, 2_000_000), (3, 150), (4, 600), (2, 600)])
def test_equals_plain_counting(spark, rows, monkeypatch, longest, block):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(collocations, "GROUP_BYTES", 3000)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    found = sorted(map(tuple, collocations.collocations(docs, longest, 5, 60).collect()))
    assert found == _plain(rows, longest, 5, 60)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
