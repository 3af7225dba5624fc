"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the
probabilities of the categories before it.  In training these come from models
that haven't seen the row, so later models learn from predictions as they will
meet them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.storage import stored

# Labelled rows that a model learns from at most (more are sampled by key).
LABELLED_ROWS = 20_000
TERMS = 192
CANDIDATES = 20_000
FOLDS = 4
RIDGE = 0.05
# Terms are whole words and word beginnings of these lengths.
BEGINNINGS = (4, 5, 6)


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-cased words of a whole text and their beginnings."""
    words = {w.strip(".,;:!?\"'()") for w in set((text or "").lower().split())}
    return {w for w in words if w}.union(w[:n] + "-" for w in words for n in BEGINNINGS if len(w) > n)


@dataclass
class ToxicityChain:
    """The terms that count, and one weight vector per category in order."""

    categories: list[str]
    terms: dict[str, int]
    weights: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        self.heads = frozenset(t[: BEGINNINGS[0]] for t in self.terms)

    def found(self, text: str | None) -> list[int]:
        """Numbers of the chain's terms in the text."""
        heads, n = self.heads, BEGINNINGS[0]
        words = " ".join(w for w in set((text or "").lower().split()) if w.lstrip(".,;:!?\"'()")[:n].rstrip(".,;:!?\"'()") in heads)
        return sorted(self.terms[t] for t in terms_of(words) if t in self.terms) if words else []

    def inputs(self, found: list) -> np.ndarray:
        rows = np.zeros((len(found), len(self.terms) + 1))
        rows[:, -1] = 1
        for row, own in zip(rows, found):
            row[np.asarray(own, int)] = 1
        return rows

    def predict(self, found: list) -> np.ndarray:
        """Probabilities, one column per category."""
        rows = self.inputs(found)
        for weights in self.weights:
            rows = np.column_stack([rows, _probability(rows @ weights)])
        return rows[:, len(self.terms) + 1 :]


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        p = _probability(rows @ weights)
        gradient = rows.T @ (labels - p) - RIDGE * weights
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + RIDGE * np.eye(len(weights)), gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _choose_terms(rows: DataFrame) -> dict[str, int]:
    """The terms that tell rows with any category from the others best."""

    def count(only: frozenset | None):
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen: Counter = Counter()
            for batch in batches:
                for text in batch["text"]:
                    own = terms_of(text)
                    seen.update(own if only is None else own & only)
            yield pd.DataFrame({"term": list(seen), "n": list(seen.values())}).astype({"term": "object", "n": "int64"})

        return part

    def totals(some: DataFrame, only: frozenset | None) -> DataFrame:
        return some.select("text").mapInPandas(count(only), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))

    frequent = totals(rows.where("any"), None).where("n >= 3").orderBy(F.desc("n"), "term").limit(CANDIDATES)
    toxic = {r["term"]: r["n"] for r in frequent.collect()}
    clean = {r["term"]: r["n"] for r in totals(rows.where("not any"), frozenset(toxic)).collect()}
    sizes = {r["any"]: r["count"] for r in rows.groupBy("any").count().collect()}
    with_, without = sizes.get(True, 0), sizes.get(False, 0)

    def gain(term: str) -> float:
        here, there = (toxic[term] + 0.1) / (with_ + 1), (clean.get(term, 0) + 0.1) / (without + 1)
        return (here - there) * np.log(here / there)

    best = sorted((t for t in toxic if toxic[t] * (without + 1) > 2 * clean.get(t, 0) * (with_ + 1)), key=lambda t: (-gain(t), t))[:TERMS]
    return {t: i for i, t in enumerate(sorted(best))}


def _learner(chain: ToxicityChain, place: int):
    """Fit the category at ``place`` without a fold, and predict that fold."""

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        x = chain.inputs(part["found"])
        if place:
            x = np.column_stack([x, np.stack(part["before"])])
        own = (part["fold"] == part["without"]).to_numpy()
        weights = _logistic(x[~own], np.stack(part["truth"])[~own, place]) if not own.all() else np.zeros(x.shape[1])
        if part["without"].iat[0] == FOLDS:
            return pd.DataFrame({"row": [-1], "p": [None], "weights": [weights]})
        return pd.DataFrame({"row": part["row"][own], "p": _probability(x[own] @ weights), "weights": None})

    return learn


def _grouper(chain: ToxicityChain, kinds: int):
    """Deal the rows of any category to ``kinds`` groups by their strongest
    term; terms that mostly occur together share a group."""

    def group(part: pd.DataFrame) -> pd.DataFrame:
        toxic = np.stack(part["truth"]).max(1) > 0
        x = chain.inputs(part["found"])
        strengths = x[toxic, :-1] * np.maximum(0, _logistic(x, toxic.astype(float))[:-1])
        strengths = strengths if strengths.size else np.zeros((len(strengths), 1))
        leading, has = strengths.argmax(1), strengths.max(1) > 0
        terms, counts = np.unique(leading[has], return_counts=True)
        groups, sizes = np.full(strengths.shape[1], -1), np.zeros(kinds, int)
        for term, n in sorted(zip(terms, counts), key=lambda pair: (-pair[1], pair[0])):
            holding = strengths[:, term] > 0
            shared = [(strengths[holding][:, groups == g] > 0).any(1).mean() for g in range(kinds)]
            groups[term] = np.argmax(shared) if max(shared) > 0.5 else np.argmin(sizes)
            sizes[groups[term]] += n
        return pd.DataFrame({"row": part["row"][toxic].to_numpy()[has], "kind": groups[leading[has]]})

    return group


def fit_toxicity(df: DataFrame, labels: DataFrame, categories: dict[str, str], key: str = "doc_id", text: str = "text", kinds: int = 0) -> ToxicityChain:
    """Learn the chain from the rows of ``df`` that ``labels`` has by key.

    ``categories`` gives the chain's order: each category's name and an SQL
    condition over the labels' columns and ``text``.  At most about
    ``LABELLED_ROWS`` labelled rows are used, so their keys can be broadcast;
    null keys are left out, null conditions count as false.  ``kinds`` puts so
    many categories, kind_1 and so on, before the others: groups of the rows of
    any category by the terms that tell them from the rest.
    """
    known = labels.where(F.col(key).isNotNull())
    share = min(1.0, LABELLED_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates([key])
    rows = df.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(known), key)
    truths = [F.coalesce(F.expr(c).cast("double"), F.lit(0.0)) for c in categories.values()]
    rows = rows.select("text", F.array(*truths).alias("truth"), F.pmod(F.xxhash64(key, F.lit("fold")), F.lit(FOLDS)).alias("fold"))
    rows = stored(rows.withColumn("any", F.array_max("truth") > 0), "labelled")
    chain = ToxicityChain(list(categories), _choose_terms(rows))

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([chain.found(t) for t in texts], dtype="object")

    # The sample goes to one task per fold: that task learns without the fold, and the last one from all rows.
    sets = F.explode(F.array(*map(F.lit, range(FOLDS + 1)))).alias("without")
    inputs = stored(rows.select(found("text").alias("found"), "truth", "fold", F.array().cast("array<double>").alias("before"), F.monotonically_increasing_id().alias("row")), "inputs")
    if kinds:
        grouped = inputs.groupBy().applyInPandas(_grouper(chain, kinds), "row long, kind int")
        own = F.array(*(F.coalesce((F.col("kind") == k).cast("double"), F.lit(0.0)) for k in range(kinds)))
        inputs = stored(inputs.join(grouped, "row", "left").withColumn("truth", F.concat(own, "truth")).drop("kind"), "inputs")
        chain.categories[:0] = [f"kind_{k + 1}" for k in range(kinds)]
    for place in range(len(chain.categories)):
        learned = stored(inputs.select("*", sets).groupBy("without").applyInPandas(_learner(chain, place), "row long, p double, weights array<double>"), "learned")
        last = learned.where("row < 0").first()
        chain.weights.append(np.array(last["weights"]) if last else np.append(np.zeros(len(chain.terms) + place), 0.0))
        inputs = inputs.join(learned.where("row >= 0").select("row", "p"), "row").withColumn("before", F.concat("before", F.array("p"))).drop("p")
    return chain


def with_toxicity(df: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """Add a probability column per category of the chain; null and empty
    texts hold no terms and get the chain's lowest answers."""
    fields = ", ".join(f"`{c}` double" for c in chain.categories)

    @F.pandas_udf(fields)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.predict([chain.found(t) for t in texts]), columns=chain.categories)

    scores = score(F.col(text))
    return df.select("*", scores.alias("_scores")).select(*(F.col(f"`{c}`") for c in df.columns), *(F.col(f"_scores.`{c}`").alias(c) for c in chain.categories))
