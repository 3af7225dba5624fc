"""Passages that repeat across documents, against a plain search."""

import random
import re

import pytest

from gridflow.llm import repeats


def _plain(rows, window):
    """Kept words and removed intervals of each row, by comparing all windows."""
    words = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for _, text in rows]
    first = {}
    for (key, _), ws in zip(rows, words):
        key = float("inf") if key is None else key
        for i in range(len(ws) - window + 1):
            run = tuple(ws[i : i + window])
            first[run] = min(first.get(run, key), key)
    found = []
    for (key, _), ws in zip(rows, words):
        own = float("inf") if key is None else key
        lost = [i for i in range(len(ws) - window + 1) if first[tuple(ws[i : i + window])] < own]
        gone = {i + k for i in lost for k in range(window)}
        edges = [i for i in range(len(ws) + 1) if (i in gone) != (i - 1 in gone)]
        found.append((key, len(ws), list(zip(edges[::2], edges[1::2])), " ".join(w for i, w in enumerate(ws) if i not in gone)))
    return found


def _found(df):
    return [(r["doc_id"], r["n_words"], [tuple(i) for i in r["removed"]], r["kept"]) for r in df.collect()]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with shared passages, repeated rows, shared keys, and null or odd texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 5))) for _ in range(60)]
    passages = [rng.choices(words, k=rng.randint(5, 40)) for _ in range(12)]
    texts = [" ".join(sum((rng.choice([rng.choices(words, k=9), rng.choice(passages)]) for _ in range(rng.randint(0, 9))), [])) for _ in range(150)]
    odd = [None, "", " \n\t ", "w " * 3000, "w w " * 40, "a\x1cb " * 40, " ".join(rng.choices(words, k=20_000)) + " " + " ".join(passages[0])]
    ids = rng.sample(range(-50, 1000), len(texts) + len(odd))
    rows = [*zip(ids, [*texts, *odd])]
    return [*rows, rows[3], rows[3], (rows[5][0], texts[6]), (None, texts[7]), (None, texts[8] + " end"), (None, texts[8] + " end")]


@pytest.mark.parametrize("block", [100, 2_000_000])
def test_equals_a_plain_search(spark, rows, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_WORDS", block)
    monkeypatch.setattr(repeats, "COMPARED_BYTES", 5000)
    monkeypatch.setattr(repeats, "CUT_BYTES", 9000)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, shard int, kept string").repartition(5)
    order = lambda r: str(r)
    assert sorted(_found(repeats.without_repeats(docs, 7)), key=order) == sorted(_plain(rows, 7), key=order)


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
