"""Pack documents into training sequences of fixed length.

Works on the histogram of piece lengths, so planning costs the same for any
number of documents.  All patterns of one to three lengths that fill a
sequence exactly are enumerated; non-negative least squares finds how often to
repeat each so that together they use up the histogram; the counts are rounded
within what is there, and a best-fit pass packs the residue.  Documents then
take the places of their length in order of a rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.storage import stored
from gridflow.llm.tokens import word_ids

# Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 10_000
# Documents whose token ids a task holds together.
DOCUMENTS_AT_ONCE = 500
_FIT_STEPS = 200


def _patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths, ascending, 0 for none, that sum to ``capacity``."""
    has = np.zeros(capacity + 1, bool)
    has[0], has[present] = True, True
    lengths = np.flatnonzero(has)
    rows = []
    for short in lengths[lengths <= capacity // 3]:
        mid = lengths[(lengths >= short) & (lengths <= (capacity - short) // 2)]
        mid = mid[has[capacity - short - mid]]
        rows.append(np.stack([np.full(len(mid), short), mid, capacity - short - mid], 1))
    return np.concatenate(rows) if rows else np.empty((0, 3), int)


def _fit(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Repeat counts >= 0 that bring the patterns' total closest to ``wanted``
    in least squares, by accelerated projected gradient steps."""
    size = len(wanted)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], x, size) for k in range(3))
        total[0] = 0
        return total

    x = np.zeros(len(patterns))
    probe = np.random.default_rng(7).random(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe /= np.linalg.norm(probe)
        probe = used(probe)[patterns].sum(1)
    step = 1 / (1.05 * np.linalg.norm(probe))
    ahead, pace = x, 1.0
    for _ in range(_FIT_STEPS):
        left = wanted - used(ahead)
        left[0] = 0
        following = np.maximum(0, ahead + step * left[patterns].sum(1))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = following + (pace - 1) / next_pace * (following - x)
        x, pace = following, next_pace
    return x


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple, int]]:
    """Pack the rest, longest first, each into the fullest sequence with room."""
    rooms: list[int] = []
    open_: dict[int, list] = {}

    def keep(room: int, lengths: tuple, count: int) -> None:
        if count:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append((lengths, count))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = room // length
            if at < len(rooms):
                lengths, there = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                lengths, there = (), -(-count // each)
            full = min(there, count // each)
            keep(room - each * length, lengths + (length,) * each, full)
            count -= full * each
            there -= full
            if there and count:
                keep(room - count * length, lengths + (length,) * count, 1)
                count, there = 0, there - 1
            if lengths:
                keep(room, lengths, there)
    return [group for groups in open_.values() for group in groups]


def packing_plan(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the documents of each length go.

    A row says: the ``count`` documents of ``length`` ranked from ``rank`` on
    go to sequences ``sequence``, ``sequence`` + 1, ... at ``offset``.
    """
    left = np.zeros(capacity + 1, "i8")
    for length, count in histogram.items():
        left[length] = count
    repeated: list[tuple[tuple, int]] = []
    patterns = _patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = _fit(patterns, left.astype(float))
        for at in np.argsort(-repeats, kind="stable"):
            if repeats[at] < 1e-3:
                break
            lengths = tuple(int(n) for n in patterns[at] if n)
            count = min(int(np.ceil(repeats[at])), *(int(left[n]) // lengths.count(n) for n in lengths))
            if count:
                repeated.append((lengths, count))
                for n in lengths:
                    left[n] -= count
    rows, taken, sequence = [], np.zeros(capacity + 1, "i8"), 0
    for lengths, count in repeated + _best_fit(left, capacity):
        offset = 0
        for n in sorted(lengths, reverse=True):
            rows.append((n, int(taken[n]), count, sequence, offset))
            taken[n] += count
            offset += n
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "count", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"])


def _pieces(data: bytes, capacity: int, ids: bool) -> Iterator[tuple]:
    """(piece, start, length, checksum and, if asked for, ids) of one document."""
    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
        part = data[at : at + 4 * capacity]
        yield piece, at // 4, len(part) // 4, zlib.crc32(part), *([part] if ids else [])


def document_pieces(df: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text", ids: bool = False) -> DataFrame:
    """Token ids of each text and an end mark 0, cut after every ``capacity`` ids.

    Returns the key, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers) and, if asked for, ``ids`` in
    that form.  A null or empty text is the end mark alone.
    """
    kind = dict(df.dtypes)[key]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer)
        try:
            for batch in batches:
                for at_row in range(0, len(batch), DOCUMENTS_AT_ONCE):
                    part = batch.iloc[at_row : at_row + DOCUMENTS_AT_ONCE]
                    rows = [(own, *piece) for own, t in zip(part["id"], part["text"]) for piece in _pieces(words.of(t) + bytes(4), capacity, ids)]
                    yield pd.DataFrame(rows, columns=names).astype({"id": batch["id"].dtype})
        finally:
            words.clear()
            word_ids.cache_clear()

    names = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if ids else [])]
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids
    return df.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(cut, schema)


def pack_documents(df: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text", ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as found.

    Returns the columns of ``document_pieces`` with ``sequence_id`` and
    ``offset``, the piece's place there; sequences have no gaps.  Repeated rows
    are packed each.  Only documents longer than ``capacity`` are cut.
    """
    pieces = stored(document_pieces(df, tokenizer, capacity, key, text, ids), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = packing_plan(histogram, capacity)
    entries = {c: plan[c].to_numpy() for c in plan}
    order = (entries["length"] << 44) + entries["rank"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(order, (length.to_numpy("i8") << 44) + rank.to_numpy("i8"), "right") - 1
        return pd.DataFrame({"sequence_id": entries["sequence"][at] + rank.to_numpy() - entries["rank"][at], "offset": entries["offset"][at]})

    # Ranks within a length: rows are counted in salted groups, which start where the groups before them end.
    salts = F.array(*(F.lit(-(-histogram.get(n, 1) // RANKED_TOGETHER)) for n in range(1, capacity + 1)))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.element_at(salts, F.col("length").cast("int"))))
    groups = salted.groupBy("length", "salt").count()
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32")
    ranked = salted.withColumn("nth", F.row_number().over(within)).join(groups, ["length", "salt"])
    placed = ranked.withColumn("at", place("length", F.col("first") + F.col("nth") - 1))
    return placed.select(F.col("id").alias(key), *pieces.columns[1:], "at.sequence_id", "at.offset")
