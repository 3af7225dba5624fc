"""Find benchmark passages, word for word or paraphrased, in documents.

Passages become TF-IDF vectors over the benchmark's terms, and a randomised
singular value decomposition over the passages of all documents, summed over
the partitions, gives them a latent space.  Windows of every document are compared with the benchmark there; those
close by cosine are checked by the longest common subsequence of words and, in
between, by whether they hold enough of the item's answer or, when none is
given, of its less common words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.storage import stored

# Benchmark items searched for in one pass over the documents.
ITEMS_AT_ONCE = 224
# Words in a window, and the step from one window to the next.
WINDOW, STEP = 64, 16
RANK, SPARE = 256, 32
# Weight of the corpus in the latent space; the rest is the benchmark's own.
CORPUS_SHARE = 0.05
# Passages multiplied at once, and terms whose products are added up together.
PASSAGES_AT_ONCE, TERMS_AT_ONCE = 32, 16
LEAST_COSINE = 0.3
# Share of an item's words found in order: certain, and with the answer.
SURE, WITH_ANSWER = 0.8, 0.5
# Words in a larger share of the texts are common; the others stand for an answer that isn't given.
COMMON = 0.1
# Share found in order that suffices, of a given answer and of the less common words.
ANSWER_HELD, TELLING_HELD = 0.5, 0.25
# Share of a passage's term weight that a window must hold.
LEAST_HELD = 0.3
# Terms with a smaller share of a passage's weight don't count towards that.
LIGHT = 0.01
# Words of a text that are looked at together.
SLAB = 4096

_MARKS = bytes.maketrans(bytes(b for b in range(33, 127) if not chr(b).isalnum()), b" " * (94 - 62))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation separates them."""
    return (text or "").lower().encode().translate(_MARKS).split()


def common_words(item: list, passage: list) -> int:
    """Length of the longest common subsequence, by bits of one number."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for word in passage:
        if hit := places.get(word, 0) & row:
            row = (row + hit | row - hit) & every
    return len(item) - row.bit_count()


@dataclass
class Items:
    """One block of the benchmark: words, answers, terms and latent passages."""

    ids: list
    words: list[list[bytes]]
    answers: list[list[bytes]]
    terms: dict[bytes, int]
    idf: np.ndarray | None = None
    latent: np.ndarray | None = None

    def telling(self, i: int) -> tuple[list[bytes], float]:
        """Words that tell item ``i`` from similar texts, and how many of them suffice."""
        if self.answers[i]:
            return self.answers[i], ANSWER_HELD * len(self.answers[i])
        words = [w for w in self.words[i] if self.idf[self.terms[w]] > -np.log(COMMON)] or self.words[i]
        return words, TELLING_HELD * len(words)

    def numbers(self, text: str | None) -> tuple[list[bytes], np.ndarray]:
        """The text's words, and for each its term number or -1."""
        words = words_of(text)
        return words, np.fromiter(map(self.terms.get, words, repeat(-1)), "i4", len(words))

    def passages(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Windows over each item's words, and whose they are."""
        owners, rows = [], []
        for i, words in enumerate(self.words):
            numbers = np.array([self.terms[w] for w in words])
            for at in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
                owners.append(i)
                rows.append(numbers[at : at + WINDOW])
        return np.array(owners), rows

    def vectors(self, passages: list[np.ndarray]) -> np.ndarray:
        """TF-IDF vectors of unit length."""
        rows = np.zeros((len(passages), len(self.terms) + 1))
        for row, numbers in zip(rows, passages):
            np.add.at(row, numbers, self.idf[numbers])
        rows = rows[:, :-1]
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _blocks(benchmark: DataFrame, item: str, text: str, answer: str | None) -> Iterator[Items]:
    columns = [F.col(item).alias("id"), F.col(text).alias("text"), (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")]
    rows = benchmark.select(*columns).where("id is not null and text is not null").distinct().toLocalIterator()
    rows = ((r["id"], words_of(r["text"]), words_of(r["answer"])) for r in rows)
    rows = (row for row in rows if row[1])
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        ids, words, answers = map(list, zip(*block))
        yield Items(ids, words, answers, {w: i for i, w in enumerate(sorted({w for own in words for w in own}))})


def _moments(items: Items, basis: np.ndarray):
    """A function that multiplies ``basis`` by its partition's passages and back.

    It gives the product in blocks of terms, (first term, numbers), to add up."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, place, idf = np.zeros_like(basis), np.zeros(len(basis), "i8"), items.idf.astype("f4")
        for batch in batches:
            numbers, lengths = (np.frombuffer(b"".join(batch[c]), "i4") for c in ("numbers", "lengths"))
            ends = np.append(0, np.cumsum(lengths))
            for at in range(0, len(lengths), PASSAGES_AT_ONCE):
                own = lengths[at : at + PASSAGES_AT_ONCE]
                found = numbers[ends[at] : ends[at + len(own)]]
                terms = np.flatnonzero(np.bincount(found))
                place[terms] = np.arange(len(terms))
                cells = np.repeat(np.arange(len(own)) * len(terms), own) + place[found]
                rows = np.bincount(cells, minlength=len(own) * len(terms)).reshape(len(own), -1) * idf[terms]
                rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype("f4")
                total[terms] += rows.T @ (rows @ basis[terms])
        first = range(0, len(total), TERMS_AT_ONCE)
        yield pd.DataFrame({"term": first, "part": [total[i : i + TERMS_AT_ONCE].tobytes() for i in first]})

    return moments


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(p, "f4").astype("f8") for p in parts["part"])
    return pd.DataFrame({"term": [parts["term"].iloc[0]], "part": [total.astype("f4").tobytes()]})


def _fit(texts: DataFrame, items: Items) -> None:
    """Term weights and the latent space, from all passages of all texts."""
    size = len(items.terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Texts with each term; then the number of texts and that of passages.
        seen, total, passages = np.zeros(size + 2, "i8"), 0, 0
        has = np.zeros(len(seen), bool)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                _, numbers = items.numbers(text)
                has[:] = False
                has[numbers] = True
                seen += has
                total += 1
                held = numbers >= 0
                if held.any():
                    lengths = np.add.reduceat(held, np.arange(0, len(held), WINDOW), dtype="i4")
                    lengths = lengths[lengths > 0]
                    passages += len(lengths)
                    rows.append((None, None, numbers[held].tobytes(), lengths.tobytes()))
            yield pd.DataFrame(rows, columns=["term", "n", "numbers", "lengths"], dtype=object)
        seen[-2:] = total, passages
        yield pd.DataFrame({"term": np.arange(len(seen)), "n": seen, "numbers": None, "lengths": None})

    counts = stored(texts.select("text").mapInPandas(count, "term int, n long, numbers binary, lengths binary"), "terms")
    seen = np.zeros(size + 2)
    for row in counts.where("term is not null").groupBy("term").agg(F.sum("n").alias("n")).collect():  # one row per term
        seen[row["term"]] = row["n"]
    items.idf = np.append(np.log((1 + seen[-2]) / (1 + seen[:-2])) + 0.01, 0.0)

    # The benchmark's own directions, filled up with random ones, meet all passages in one go.
    mine = items.vectors(items.passages()[1])
    random = np.random.default_rng(7).normal(size=(size, min(RANK + SPARE, size)))
    basis = np.linalg.svd(mine.T @ (mine @ random) + 1e-3 * random, full_matrices=False)[0]
    total = mine.T @ (mine @ basis)
    share = CORPUS_SHARE * len(mine) / max(1, seen[-1])
    parts = counts.where("term is null").select("numbers", "lengths").mapInPandas(_moments(items, basis.astype("f4")), "term int, part binary")
    for row in parts.groupBy("term").applyInPandas(_added, "term int, part binary").toLocalIterator():
        part = np.frombuffer(row["part"], "f4").reshape(-1, total.shape[1])
        total[row["term"] : row["term"] + len(part)] += share * part
    basis, strength, _ = np.linalg.svd(total, full_matrices=False)
    basis = basis[:, strength > 1e-9 * strength[0]][:, :RANK]
    items.latent = (np.append(basis, np.zeros((1, basis.shape[1])), 0) * items.idf[:, None]).astype("f4")


def _search(items: Items):
    """A function from a text to its (item, cosine, overlap, word) matches."""
    owners, own = items.passages()
    targets = np.stack([items.latent[p].sum(0) for p in own])
    lengths = np.maximum(np.linalg.norm(targets, axis=1), 1e-9)
    # Products of a window and a passage are sums over the window's terms; terms of next to no weight are left out.
    products = items.latent @ targets.T
    counts = np.flatnonzero(items.idf**2 > LIGHT * lengths.min() ** 2)
    counts = np.isin(np.arange(-1, len(items.idf) - 1), counts)
    each = WINDOW // STEP
    telling = [items.telling(i) for i in range(len(items.words))]

    def search(text: str | None) -> list[tuple]:
        words, numbers = items.numbers(text)
        best: dict[int, tuple] = {}
        for begin in range(0, len(words), SLAB):
            part = numbers[begin : begin + SLAB + WINDOW - STEP]
            places = np.flatnonzero(counts[part + 1])
            if not len(places):
                continue
            own_step = places // STEP
            first = np.flatnonzero(np.diff(own_step, prepend=-1))
            steps = np.zeros((-(-len(part) // STEP), len(targets)), "f4")
            steps[own_step[first]] = np.add.reduceat(products[part[places]], first, 0)
            windows = sum(steps[i : max(1, len(steps) - each + 1) + i] for i in range(min(each, len(steps))))
            for row, column in zip(*np.nonzero(windows >= LEAST_HELD * lengths**2)):
                at = begin + int(row) * STEP
                size = np.linalg.norm(items.latent[numbers[at : at + WINDOW]].sum(0))
                cosine = float(windows[row, column] / lengths[column] / max(size, 1e-9))
                if cosine < LEAST_COSINE:
                    continue
                i = int(owners[column])
                size = len(items.words[i])
                passage = words[max(0, at - size) : at + WINDOW + size]
                overlap = common_words(items.words[i], passage) / size
                answer, enough = telling[i]
                if overlap >= SURE or overlap >= WITH_ANSWER and common_words(answer, passage) >= enough:
                    best[i] = max(best.get(i, ()), (overlap, cosine, -at))
        return [(items.ids[i], cosine, overlap, -at) for i, (overlap, cosine, at) in best.items()]

    return search


def _matches(items: Items, kind: str):
    @F.pandas_udf(kind)
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = _search(items)
        for texts in batches:
            yield pd.Series([search(t) for t in texts], dtype="object")

    return matches


def contaminated_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", items_text: str = "text", answer: str | None = None, name: str = "matches") -> DataFrame:
    """Add the benchmark items that each text holds.

    ``name`` is an array of (item, cosine, overlap, word): the item's id, the
    latent cosine, the share of its words found in order, and the number of
    the word at which the best window starts.  It is empty for clean, null and
    empty texts.  ``answer`` names the benchmark's answer column; where there
    is none, the item's less common words take its place.  The benchmark is searched
    for in blocks of fixed size; items without id or words match nothing.
    A column called ``name`` is replaced.
    """
    kind = f"array<struct<item {dict(benchmark.dtypes)[item]}, cosine double, overlap double, word long>>"
    found = F.array().cast(kind)
    for items in _blocks(benchmark, item, items_text, answer):
        _fit(df.select(F.col(text).alias("text")), items)
        found = F.concat(found, _matches(items, kind)(F.col(text)))
    return df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() != name.lower()), found.alias(name))
