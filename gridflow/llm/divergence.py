"""How far the sources of a corpus differ in their words.

One pass over the texts indexes them in memory: a task builds the postings of a
block of documents until its memory is full, and sends them off as runs in order
of their terms.  All runs of a share of the terms meet in one group and are
merged with a heap into the frequency of each term in each source.

Two sources differ by the same amount in every term that neither has.  Pairs of
sources start from that amount, and each posting only corrects it.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.arrays import groups_for, slices
from gridflow.llm.storage import stored

# Postings that a task holds before it sends them off, and bytes of text whose terms meet in one group.
BLOCK_POSTINGS = 500_000
GROUP_BYTES = 16 << 20
# Terms times sources that are compared together.
COMPARED_CELLS = 250_000
# Terms are ASCII letters, in lower case, and all characters beyond ASCII.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


class _Postings:
    """Occurrences of terms, and documents that have them, in one block."""

    def __init__(self) -> None:
        self.occurrences, self.documents, self.size = defaultdict(Counter), defaultdict(Counter), 0

    def add(self, source: tuple, text: str) -> None:
        terms = text.encode().translate(_LETTERS).split()
        own = self.documents[source]
        self.size -= len(own)
        self.occurrences[source].update(terms)
        own.update(set(terms))
        self.size += len(own)

    def runs(self, groups: int) -> pd.DataFrame:
        """The postings of each source and group of terms, in order of the terms."""
        rows = []
        for (lang, source), own in self.occurrences.items():
            terms = np.array(sorted(own), dtype=object)
            group = np.fromiter(map(crc32, terms), "i8", len(terms)) % groups
            order = np.argsort(group, kind="stable")
            for g, start, end in slices(group[order]):
                part = terms[order[start:end]]
                counts = (np.fromiter(map(c.__getitem__, part), "i8", len(part)).tobytes() for c in (own, self.documents[lang, source]))
                rows.append((lang, g, source, b" ".join(part), *counts))
        return pd.DataFrame(rows, columns=["lang", "group", "source", "terms", "n", "documents"])


def _merged(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Merge runs into one frequency per term and source, for terms that enough documents have."""
    runs = [
        zip(terms.split(b" "), [source] * (len(n) // 8), np.frombuffer(n, "i8").tolist(), np.frombuffer(documents, "i8").tolist())
        for source, terms, n, documents in zip(rows["source"], rows["terms"], rows["n"], rows["documents"])
    ]
    found = []
    for term, postings in groupby(heapq.merge(*runs, key=itemgetter(0)), key=itemgetter(0)):
        postings = list(postings)
        if sum(p[3] for p in postings) >= least:
            frequency = Counter()
            for _, source, n, _ in postings:
                frequency[source] += n
            total = sum(frequency.values())
            found += [(term.decode(), source, n, total, not i) for i, (source, n) in enumerate(frequency.items())]
    return pd.DataFrame(found, columns=["term", "source", "n", "total", "first"]).assign(lang=rows["lang"].iat[0])


def term_frequencies(df: DataFrame, least: int, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Occurrences of each term in each source that has it.

    Kept are the terms that at least ``least`` documents of the language have.
    Returns ``lang``, ``source``, ``term``, ``n``, ``total`` (in the whole
    language) and ``first`` (true in one row of each term).
    """
    groups = groups_for(df, text, GROUP_BYTES)

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = _Postings()
        for batch in batches:
            for own in zip(batch["lang"], batch["source"], batch["text"]):
                block.add(own[:2], own[2])
                if block.size >= BLOCK_POSTINGS:
                    yield block.runs(groups)
                    block = _Postings()
        yield block.runs(groups)

    slim = df.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("lang", lang), ("source", source), ("text", text))))
    runs = slim.mapInPandas(indexed, "lang string, group long, source string, terms binary, n binary, documents binary")
    return runs.groupBy("lang", "group").applyInPandas(
        lambda rows: _merged(rows, least), "lang string, source string, term string, n long, total long, first boolean"
    )


def _rate(n: str | Column, total: str, terms: str = "terms") -> Column:
    """Smoothed share of ``n`` occurrences, in whole billionths and at least 1; exact for any counts."""
    n = F.col(n) if isinstance(n, str) else n
    top = (n + 2).cast("decimal(38, 0)") * 1_000_000_000
    return F.when(F.col(terms) > 0, 1 + F.call_function("div", top, F.col(total).cast("decimal(38, 0)") + 2 * F.col(terms)))


def _differences(postings: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """For each two sources, their difference summed over the terms of one block."""
    if sources.empty:
        return pd.DataFrame(columns=["lang", "source", "item", "value"])
    names, absent = np.array(sources["source"].iat[0], dtype=object), np.array(sources["absent"].iat[0], "i8")
    size = len(names)
    total = np.zeros((size, size), "i8")
    if len(postings):
        terms, distinct = pd.factorize(postings["term"])
        own = pd.Index(names).get_indexer(postings["source"])
        rates, has = np.tile(absent, (len(distinct), 1)), np.zeros((len(distinct), size), bool)
        rates[terms, own], has[terms, own] = postings["p"], True
        for s in range(size):
            unseen = (absent[s] - absent) ** 2 // (absent[s] + absent)
            rows = has[:, s]
            p, q = rates[rows, s, None], rates[rows]
            # A term that both have is corrected by the first of them only.
            due = ~has[rows] | (np.arange(size) > s)
            corrections = (((p - q) ** 2 // (p + q) - unseen) * due).sum(0)
            corrections[s] = 0
            total[s] += corrections + len(distinct) * unseen
            total[:, s] += corrections
    a, b = np.nonzero(~np.eye(size, dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iat[0], "source": names[a], "item": names[b], "value": total[a, b]})


def source_divergence(
    df: DataFrame, least: int = 10, top: int = 10, lang: str = "lang", source: str = "source", text: str = "text"
) -> DataFrame:
    """Compare the word frequencies of the sources of each language.

    Terms are runs of ASCII letters (A-Z lower-cased) and characters beyond
    ASCII that at least ``least`` documents of the language have.  With ``n`` of
    the source's ``N`` occurrences and ``V`` terms, a term's share is
    ``p = 1 + (n + 2) / (N + 2 V)`` in billionths, and two shares differ by
    ``(p - q)**2 / (p + q)``, both rounded down.  Nulls count as ''.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language with the differences
    summed over all terms; part ``term`` has up to ``top`` terms that the source
    uses more than the language does.
    """
    frequencies = stored(term_frequencies(df, least, lang, source, text), "frequencies")
    groups = df.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("lang", lang), ("source", source)))).distinct()
    sums = frequencies.groupBy("lang", "source").agg(F.sum("n").alias("own"), F.sum(F.col("first").cast("long")).alias("terms"))
    within = Window.partitionBy("lang")
    sizes = groups.join(sums, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("own", F.lit(0)).alias("own"), F.coalesce(F.sum("own").over(within), F.lit(0)).alias("all"),
        F.coalesce(F.sum("terms").over(within), F.lit(0)).alias("terms"), F.ceil(F.sum("terms").over(within) * F.count("*").over(within) / COMPARED_CELLS).alias("blocks"),
    )
    sizes = stored(sizes.withColumn("blocks", F.greatest("blocks", F.lit(1))), "sizes")
    rates = frequencies.join(sizes, ["lang", "source"]).withColumn("p", _rate("n", "own"))

    # The result has a row for each two sources of a language, so a list of its sources is small beside it.
    absent = F.struct("source", F.coalesce(_rate(F.lit(0), "own"), F.lit(0)).alias("absent"))
    sources = sizes.groupBy("lang", "blocks").agg(F.array_sort(F.collect_list(absent)).alias("all"))
    sources = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "all.source", "all.absent")
    blocks = rates.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "p")
    pairs = blocks.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInPandas(
        _differences, "lang string, source string, item string, value long"
    )
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    terms = rates.withColumn("q", _rate("total", "all")).where("p > q")
    terms = terms.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"), F.lit("term").alias("part"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(best)).select(columns).unionByName(terms.select(columns))
