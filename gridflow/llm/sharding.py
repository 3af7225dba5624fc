"""Even, stable placement of rows on shards by a permutation-filled table.

Every shard orders the slots of a prime-sized table by a permutation of its
own.  The shards take turns, each claiming its next free slot, so all get the
same number of slots, give or take one, and few slots change owner when a
shard comes or goes.  A row's place is one look in the table.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.storage import free_name

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % i for i in range(2, int(n**0.5) + 1))


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for each slot."""
    if not _is_prime(slots) or not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("slots must be a prime number no smaller than the number of shards, whose names must differ")
    starts = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    steps = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    owner, left = [-1] * slots, slots
    while True:
        for i, step in enumerate(steps):
            while owner[starts[i]] >= 0:
                starts[i] = (starts[i] + step) % slots
            owner[starts[i]] = i
            left -= 1
            if not left:
                return owner


def place_on_shards(df: DataFrame, shards: list[str], keys: list[str], slots: int = SLOTS, name: str = "shard") -> DataFrame:
    """Add the shard of each row as the string column ``name``.

    Rows with equal ``keys`` share a shard; nulls count as a value of their
    own.  The table has ``slots`` rows whatever the data, so it is broadcast.
    A column of that name is replaced; it may be one of ``keys``.
    """
    spark = df.sparkSession
    slot = free_name(df, "slot")
    owners = F.from_json(F.lit(json.dumps([shards[i] for i in lookup_table(shards, slots)])), "array<string>")
    table = spark.range(1).select(F.posexplode(owners).alias(slot, name))
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys]
    hashed = df.withColumn(slot, F.pmod(F.xxhash64(*parts), F.lit(slots)).cast("int")).drop(name)
    return hashed.join(F.broadcast(table), slot).drop(slot)
