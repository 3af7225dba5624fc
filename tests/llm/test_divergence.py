"""Word frequencies of sources, against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gridflow.llm import divergence


def _plain(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: c for (l, s), c in counts.items() if l == lang}
        total = sum(own.values(), Counter())

        def share(c, t):
            return 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))

        def difference(p, q):
            return (p - q) ** 2 // (p + q)

        shares = {s: {t: share(c, t) for t in kept} for s, c in own.items()}
        pairs = [(-sum(difference(shares[source][t], shares[s][t]) for t in kept), s.encode()) for s in own if s != source]
        terms = [(-difference(p, q), t.encode()) for t, p in shares[source].items() if own[source][t] and p > (q := share(total, t))]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of several sources, with nulls, repeated rows, and sources and languages without terms."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abCdéЖ", k=rng.randint(1, 3))) for _ in range(50)]
    def text(seed):
        return "".join(w + rng.choice(" ,1_\n-") for w in rng.choices(words[seed:] + words[:3], k=rng.randint(0, 60)))
    rows = [(rng.choice(["en", "en", "de", None]), f"s{(s := rng.randrange(6))}", text(5 * s)) for _ in range(200)]
    return [*rows, *[rows[0]] * 9, ("en", None, "abc"), ("en", "", None), ("en", "silent", "12 34"), ("xx", "a", "once"), ("xx", "b", ""), ("yy", "alone", None)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counting(spark, rows, monkeypatch, small):
    if small:
        for name, value in (("BLOCK_POSTINGS", 40), ("GROUP_BYTES", 2000), ("COMPARED_CELLS", 60)):
            monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string").repartition(3)
    found = sorted(map(tuple, divergence.source_divergence(docs, 5, 4).collect()))
    assert found == _plain(rows, 5, 4)


def test_counts_beyond_64_bits(spark):
    df = spark.createDataFrame([(10**13, 3 * 10**13, 7)], "n long, own long, terms long")
    assert df.select(divergence._rate("n", "own")).first()[0] == 1 + 10**9 * (10**13 + 2) // (3 * 10**13 + 14)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
