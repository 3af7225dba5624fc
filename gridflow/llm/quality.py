"""Document quality by random Fourier features of text statistics.

Random cosine features approximate a Gaussian kernel over a document's
statistics.  Each partition sums its share of the normal equations, the sums
give ridge weights, and isotonic regression on further labelled rows turns the
ridge output into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 256
RIDGE = 1e-2
BINS = 1000

# Bytes by kind; bytes of other scripts fall under none of these.
_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#*%$&@^~+=_",
    b"|<>[]{}\\/`", b" ", b"\n\r\t",
]
_BYTE_KIND = np.zeros((256, len(_KINDS) + 1))
for _i, _kind in enumerate(_KINDS):
    _BYTE_KIND[list(_kind), _i] = 1
_BYTE_KIND[128:, -1] = 1
STATISTICS = 7 + _BYTE_KIND.shape[1]


def statistics(text: str | None) -> np.ndarray:
    """Length, repetition and character statistics of one whole text."""
    data = (text or "").encode()
    words = (text or "").split()
    counts = Counter(words)
    lines = [x for x in (text or "").split("\n") if x]
    n = max(1, len(words))
    return np.array([
        np.log1p(len(data)), np.log1p(len(words)), len(data) / n / 10, len(counts) / n,
        max(counts.values(), default=0) / n, len(set(lines)) / max(1, len(lines)), np.log1p(len(data) / max(1, len(lines))),
        *np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BYTE_KIND / max(1, len(data))),
    ])


@dataclass
class QualityModel:
    """What scoring needs: scaling, cosine features, weights, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos((rows - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(rows), 1))])

    def output(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of good quality for each text."""
        rows = np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS)
        return np.interp(self.output(rows), self.raw, self.calibrated)


def _isotonic(raw: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the mean label rises with the output."""
    pools: list[list[float]] = []
    for x, s, n in zip(raw, sums, counts):
        pools.append([x * n, s, n])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([x / n for x, _, n in pools]), np.array([s / n for _, s, n in pools])


def fit_quality(df: DataFrame, labels: DataFrame, calibration: str, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from the rows of ``df`` that ``labels`` has by key.

    ``calibration`` is an SQL condition on the label's ``key``: those rows
    calibrate, the others fit.  Null keys and labels are left out, a key with
    several labels counts with their mean.  All labelled rows count; texts are
    measured before they meet their labels, so that only statistics move.
    Without labels every score is 0.5.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(key).agg(F.avg(label).alias("label")).select(F.col(key).alias("id"), "label", F.expr(calibration).alias("late"))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), measured(text).alias("x")).join(known, "id")
    measures = rows.select("x", "label", F.coalesce("late", F.lit(False)).alias("late")).checkpoint()
    sums = measures.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).orderBy("i").collect()
    mean = np.array([r["m"] for r in sums] or [0.0] * STATISTICS)
    scale = np.array([r["s"] for r in sums] or [1.0] * STATISTICS)
    random = np.random.default_rng(7)
    model = QualityModel(
        mean, np.where(scale > 1e-9, scale, 1.0), random.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES)),
        random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["x"]))
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    early = measures.where("not late").select("x", "label")
    cells = early.mapInPandas(normal_equations, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for r in cells.collect():  # as many rows as the equations have numbers
        total.flat[r["cell"]] = r["value"]
    if not total[-1, -2]:
        return model
    gram = total[:, :-1]
    model.weights = np.linalg.solve(gram + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    @F.pandas_udf("double")
    def output(x: pd.Series) -> pd.Series:
        return pd.Series(model.output(np.stack(x)) if len(x) else [], dtype="float64")

    late = measures.where("late").select(output("x").alias("raw"), "label")
    bins = late.groupBy(F.floor(F.col("raw").cast("double") * BINS / 2).alias("bin")).agg(F.avg("raw").alias("raw"), F.sum("label").alias("label"), F.count("*").alias("n")).where(F.abs("bin") < 4 * BINS).orderBy("bin").collect()
    if bins:
        model.raw, model.calibrated = _isotonic(*(np.array([r[c] for r in bins], float) for c in ("raw", "label", "n")))
    else:
        model.raw, model.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def with_quality(df: DataFrame, model: QualityModel, name: str = "score", text: str = "text") -> DataFrame:
    """Add the model's score of column ``text``, from 0 to 1, also for null
    and empty texts."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")

    return df.withColumn(name, score(F.col(text)))
