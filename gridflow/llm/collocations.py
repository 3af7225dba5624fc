"""Words that keep appearing together, per language.

Each word starts one window: itself and the words that follow it, padded where
its piece of text ends.  Only these longest windows are counted; Spark's ROLLUP
then sums them over shorter and shorter beginnings, which gives the count of
every shorter phrase without listing those.

Windows are counted packed, in groups that hold all windows with the same first
two words.  There it is known which beginnings are too rare to matter, and the
words after those are dropped from the window; its first word counts on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.arrays import groups_for, slices
from gridflow.llm.storage import stored

# Words that a task counts together, and bytes of text whose windows meet in one group.
BLOCK_WORDS = 2_000_000
GROUP_BYTES = 16 << 20
# Candidates of a language are ranked in so many parts first.
RANKED_APART = 64
# ASCII letters in lower case, and one mark for all characters that end a piece.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz,,,,,,,,,,")


def _numbering() -> defaultdict:
    """Numbers for words as they come; 0 is padding."""
    numbers = defaultdict(count().__next__)
    numbers[b""]
    return numbers


def _mixed(columns: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(columns[0]), "u8")
    for column in columns:
        total = (total + column) * np.uint64(0x9E3779B97F4A7C15)
    return total >> np.uint64(24)


class _Block:
    """The words of one language that a task has read, as numbers."""

    def __init__(self) -> None:
        self.numbers, self.texts = _numbering(), []

    def add(self, text: str) -> int:
        words = text.encode().translate(_PLAIN).replace(b",", b" , ").split()
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, [*words, b","]), "i4", len(words) + 1))
        return len(words)

    def windows(self, longest: int) -> pd.DataFrame:
        """Distinct longest windows, with 0 after the end of a piece, and their counts."""
        words = np.concatenate(self.texts)
        words[words == self.numbers[b","]] = 0
        columns = [words]
        for k in range(1, longest):
            following = np.r_[words[k:], np.zeros(min(k, len(words)), "i4")]
            columns.append(np.where(columns[-1] > 0, following, 0))
        whole = pd.DataFrame({k: c[words > 0] for k, c in enumerate(columns)})
        return whole.groupby([*whole], sort=False).size().rename("n").reset_index()

    def packed(self, lang: str, longest: int, groups: int) -> Iterator[tuple]:
        windows = self.windows(longest)
        if windows.empty:
            return
        names = np.array([*self.numbers], dtype=object)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), "u8", len(names))
        columns = [hashes[windows[k]] for k in range(longest)]
        pair = _mixed(columns[:2])
        # A pair with very many continuations is spread over all groups, and none of them may judge it.
        _, own, sizes = np.unique(pair, return_inverse=True, return_counts=True)
        wide = sizes[own] > BLOCK_WORDS / groups
        windows["wide"], windows["group"] = wide, np.where(wide, _mixed(columns), pair) % np.uint64(groups)
        if wide.any():
            known = windows[wide].assign(n=0, group=pair[wide] % np.uint64(groups)).drop_duplicates([0, 1])
            known[[*range(2, longest)]] = 0
            windows = pd.concat([windows, known])
        windows = windows.sort_values("group", kind="stable")
        for group, start, end in slices(windows["group"].to_numpy()):
            part = windows.iloc[start:end]
            used, codes = np.unique(np.r_[0, part[[*range(longest)]].to_numpy().T.ravel()], return_inverse=True)
            arrays = b" ".join(names[used]), codes[1:].astype("i4").tobytes(), part["n"].to_numpy("i8").tobytes(), part["wide"].to_numpy("i1").tobytes()
            yield lang, int(group), *(zstandard.compress(a, 1) for a in arrays)


def _merged(rows: pd.DataFrame, longest: int, least: int) -> pd.DataFrame:
    """Counts of one group's windows, each cut after its last beginning of two
    or more words that occurs ``least`` times."""
    numbers, parts = _numbering(), []
    for words, codes, n, wide in zip(*(map(zstandard.decompress, rows[c]) for c in ("words", "codes", "n", "wide"))):
        own = np.fromiter(map(numbers.__getitem__, words.split(b" ")), "i4")
        part = dict(enumerate(own[np.frombuffer(codes, "i4")].reshape(longest, -1)))
        parts.append(pd.DataFrame(part | {"n": np.frombuffer(n, "i8"), "wide": np.frombuffer(wide, "i1")}))
    windows = pd.concat(parts)
    columns = [*range(longest)]
    windows = windows.groupby(columns, sort=False).agg({"n": "sum", "wide": "max"}).reset_index()
    windows["wide"] = windows.groupby(columns[:2], sort=False)["wide"].transform("max")
    for k in range(2, longest + 1):
        total = windows.groupby(columns[:k], sort=False)["n"].transform("sum")
        windows.loc[(total < least) & (windows["wide"] == 0), columns[k - 1 :]] = 0
    windows = windows.groupby(columns, sort=False)["n"].sum().reset_index()
    windows = windows[windows["n"] > 0]
    names = np.array([None, *(w.decode() for w in [*numbers][1:])], dtype=object)
    return pd.DataFrame({"lang": rows["lang"].iat[0]} | {f"w{k}": names[windows[k]] for k in columns} | {"n": windows["n"]})


def phrase_counts(df: DataFrame, longest: int, least: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in its language.

    Returns ``lang``, ``words`` (an array; empty for the count of all words)
    and ``n``, for phrases that occur at least ``least`` times.
    """
    groups = groups_for(df, text, GROUP_BYTES)

    def count_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks, size = defaultdict(_Block), 0

        def full() -> pd.DataFrame:
            rows = [row for own, block in blocks.items() for row in block.packed(own, longest, groups)]
            return pd.DataFrame(rows, columns=["lang", "group", "words", "codes", "n", "wide"])

        for batch in batches:
            for own, t in zip(batch["lang"], batch["text"]):
                size += blocks[own].add(t)
                if size >= BLOCK_WORDS:
                    yield full()
                    blocks, size = defaultdict(_Block), 0
        if blocks:
            yield full()

    slim = df.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    packed = slim.mapInPandas(count_blocks, "lang string, group int, words binary, codes binary, n binary, wide binary")
    words = [f"w{k}" for k in range(longest)]
    schema = f"lang string, {', '.join(f'{w} string' for w in words)}, n long"
    windows = stored(packed.groupBy("lang", "group").applyInPandas(lambda rows: _merged(rows, longest, least), schema), "windows")

    def rolled(rows: DataFrame, columns: list[str]) -> DataFrame:
        own = F.filter(F.array(*columns), lambda w: w.isNotNull())
        sums = rows.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.bit_count(F.grouping_id()).alias("summed"))
        # Padding and summed columns are both null: a phrase is right where only its own words are left.
        return sums.select("lang", own.alias("words"), "n", "summed").where(F.size("words") + F.col("summed") == len(columns)).drop("summed")

    sums = rolled(windows.where("w1 is not null"), words).unionByName(rolled(windows.where("w1 is null"), words[:1]))
    return sums.groupBy("lang", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.size("words") == 0))


def collocations(
    df: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Texts end a piece at ``.,;:!?`` and line breaks, and a word at blanks and
    tabs; A-Z are lower-cased, null texts are empty and a null language is
    ``und``.  Phrases have two to ``longest`` words and occur ``a >= least``
    times.  Cut in two parts that occur ``l`` and ``r`` times, a phrase scores
    ``a * a / (l * r)`` in whole millionths; its worst cut counts, the first of
    equal ones.  A phrase is left out if a longer one holds it and occurs at
    least ``covered`` percent as often.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; ties
    go by ``a``, then by the phrase's bytes.
    """
    counts = stored(phrase_counts(df, longest, least, lang, text), "phrases")
    phrases = counts.where("size(words) > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left = counts.select("lang", F.col("words").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words))")})
    score = F.expr("(1000000 * cast(a as decimal(38, 0)) * a) div (cast(l as decimal(38, 0)) * r)")
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    worst = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = F.expr("""flatten(transform(sequence(2, size(words) - 1), m ->
        transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))""")
    longer = phrases.where("size(words) > 2").select("lang", F.explode(inside).alias("words"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "words").agg(F.max("within").alias("within"))
    kept = worst.join(longer, ["lang", "words"], "left").where(F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True)))
    kept = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))
    for groups in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*best))).where(F.col("rank") <= top)
    totals = counts.where("size(words) = 0").select("lang", "n")
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
