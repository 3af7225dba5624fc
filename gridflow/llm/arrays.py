"""Columns of numbers packed into binary values, to move millions of small
entries between tasks in few rows."""

from __future__ import annotations

from math import ceil

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed differences; short where neighbours are close."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), kind), dtype=kind)


def groups_for(df: DataFrame, text: str, each: int) -> int:
    """How many groups of about ``each`` bytes the texts of ``df`` make."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(ceil(total / each), 1)


def slices(sorted_groups: np.ndarray):
    """(group, start, end) of each run of equal values."""
    starts = np.flatnonzero(np.r_[True, sorted_groups[1:] != sorted_groups[:-1]]) if len(sorted_groups) else np.array([], int)
    yield from zip(sorted_groups[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(sorted_groups)])
