"""Remove passages that an earlier document has word for word.

Every window of consecutive words gets a Rabin-Karp hash.  Spark gathers equal
hashes from all documents; the smallest key among them keeps the window, and
the places of the others go back to their documents, where overlapping windows
merge into the longest intervals to remove.

Hashes and places travel packed, one row per group of hashes and block of
documents.  A window that a block holds many times is settled there except
for its first document, so a passage in a third of all documents puts one entry a
block, not one a document, into its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.arrays import groups_for, packed, slices, unpacked

# Words that a task hashes together.
BLOCK_WORDS = 2_000_000
# Bytes of text whose windows are compared in one group, and whose documents are cut in one.
COMPARED_BYTES, CUT_BYTES = 16 << 20, 8 << 20
# Odd factors of the two hashes: one names a window, the other its group.
NAME, GROUP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# Stands for a null key, so that documents without one come last.
LAST = 2**63 - 1


def window_hashes(words: np.ndarray, window: int, factor: np.uint64) -> np.ndarray:
    """Rabin-Karp hash of every run of ``window`` neighbouring word hashes, modulo 2**64."""
    count = max(len(words) - window + 1, 0)
    found = np.zeros(count, "u8")
    for k in range(window):
        found = found * factor + words[k : k + count]
    return found


def _block(documents: list[tuple], window: int, groups: int) -> Iterator[tuple]:
    """One row per group: the windows of these documents and where they are."""
    documents.sort(key=lambda d: d[0])
    keys, marks = (np.array([d[i] for d in documents], "i8") for i in (0, 1))
    sizes = np.array([len(d[2]) for d in documents])
    words = np.concatenate([d[2] for d in documents])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(place + window <= sizes[owner])
    if not len(whole):
        return
    names, owner, place = window_hashes(words, window, NAME)[whole], owner[whole], place[whole].astype("i4")
    group = ((window_hashes(words, window, GROUP)[whole] >> np.uint64(20)) % np.uint64(groups)).astype("i4")

    # Equal windows stay in order of their keys: those behind the first key are repeats already.
    order = np.argsort(names, kind="stable")
    new = np.r_[True, names[order][1:] != names[order][:-1]]
    first_key = keys[owner[order]][new][np.cumsum(new) - 1]
    open_ = np.empty(len(names), bool)
    open_[order] = keys[owner[order]] == first_key

    order = np.argsort(group, kind="stable")
    for own, start, end in slices(group[order]):
        part = order[start:end]
        asked = open_[part]
        yield own, names[part[asked]].tobytes(), packed(asked.astype("i1")), *_places(keys[owner[part]], marks[owner[part]], place[part])


def _places(keys: np.ndarray, marks: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes, bytes]:
    return packed(keys), packed(marks), packed(place)


def _placed(rows: pd.DataFrame) -> list[np.ndarray]:
    """Keys, marks and places of all entries in these rows."""
    return [np.concatenate([unpacked(d, kind) for d in rows[c]] or [np.array([], kind)]) for c, kind in (("keys", "i8"), ("marks", "i8"), ("places", "i4"))]


def _later_repeats(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """The windows of one group that a smaller key has too, by shard of their document."""
    keys, marks, places = _placed(rows)
    names = np.concatenate([np.frombuffer(d, "u8") for d in rows["names"]])
    asked = np.concatenate([unpacked(d, "i1") for d in rows["asked"]]).astype(bool)
    repeated = ~asked
    order = np.argsort(names)
    starts = np.flatnonzero(np.r_[True, names[order][1:] != names[order][:-1]])
    own = keys[asked][order]
    later = np.empty(len(names), bool)
    later[order] = own > np.repeat(np.minimum.reduceat(own, starts), np.diff([*starts, len(own)]))
    repeated[asked] = later
    keys, marks, places = keys[repeated], marks[repeated], places[repeated]
    shard = (keys % shards + marks % shards) % shards
    order = np.lexsort((places, keys, shard))
    found = [(own, *_places(keys[part], marks[part], places[part])) for own, start, end in slices(shard[order]) for part in [order[start:end]]]
    return pd.DataFrame(found, columns=["shard", "keys", "marks", "places"])


def _intervals(places: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Windows that begin at these places, merged where they touch or overlap."""
    places = np.unique(places)
    new = np.flatnonzero(np.r_[True, places[1:] > places[:-1] + window])
    return [(int(a), int(b) + window) for a, b in zip(places[new], places[[*(new[1:] - 1), -1]])]


def _cut(documents: pd.DataFrame, repeats: pd.DataFrame, window: int) -> pd.DataFrame:
    """The words that each document keeps, and the intervals it loses."""
    keys, marks, places = _placed(repeats)
    order = np.lexsort((marks, keys))
    keys, marks, places = keys[order], marks[order], places[order]
    new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (marks[1:] != marks[:-1])]) if len(keys) else []
    found = {(int(keys[a]), int(marks[a])): places[a:b] for a, b in zip(new, [*new[1:], len(keys)])}
    rows = []
    for key, mark, text in zip(documents["key"], documents["mark"], documents["text"]):
        words = text.encode().split()
        lost = _intervals(found[key, mark], window) if (key, mark) in found else []
        ends = [0, *chain.from_iterable(lost), len(words)]
        kept = b" ".join(chain.from_iterable(words[a:b] for a, b in zip(ends[::2], ends[1::2])))
        rows.append((None if key == LAST else key, len(words), [{"start": a, "end": b} for a, b in lost], kept.decode()))
    return pd.DataFrame(rows, columns=["key", "n_words", "removed", "kept"]).astype({"key": "Int64"})


def without_repeats(df: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a run of ``window`` words that also stands in a
    document with a smaller key.

    Words are runs of characters other than ASCII white space, compared as they
    are; runs are judged on the texts as given.  ``key`` is an integer column.
    Returns one row per row of ``df``: the key, ``n_words``, ``removed`` (word
    intervals, start inclusive from 0, end exclusive) and ``kept`` (the other
    words, joined by one space).  Null texts have no words.  Rows that share a
    key don't count as repeats of each other; rows without a key come after all
    others.
    """
    slim = df.select(
        F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("mark", F.crc32("text"))
    groups, shards = groups_for(df, text, COMPARED_BYTES), groups_for(df, text, CUT_BYTES)
    columns = ["group", "names", "asked", "keys", "marks", "places"]

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size = [], 0
        for batch in batches:
            for own, mark, t in zip(batch["key"], batch["mark"], batch["text"]):
                words = t.encode().split()
                if len(words) >= window:
                    block.append((own, mark, np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))))
                    size += len(words)
                if size >= BLOCK_WORDS:
                    yield pd.DataFrame(_block(block, window, groups), columns=columns)
                    block, size = [], 0
        if block:
            yield pd.DataFrame(_block(block, window, groups), columns=columns)

    windows = slim.mapInPandas(hashed, "group int, names binary, asked binary, keys binary, marks binary, places binary")
    repeats = windows.groupBy("group").applyInPandas(
        lambda rows: _later_repeats(rows, shards), "shard long, keys binary, marks binary, places binary"
    )
    sharded = slim.withColumn("shard", (F.pmod("key", F.lit(shards)) + F.pmod("mark", F.lit(shards))) % shards)
    cut = sharded.groupBy("shard").cogroup(repeats.groupBy("shard")).applyInPandas(
        lambda documents, rows: _cut(documents, rows, window),
        "key long, n_words long, removed array<struct<start: int, end: int>>, kept string",
    )
    return cut.withColumnRenamed("key", key)
