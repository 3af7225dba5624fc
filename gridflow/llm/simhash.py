"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's fingerprint sums the bits of the hashes of its word shingles.
Distinct fingerprints are dealt to shards by a vantage-point tree: each inner
node splits by Hamming distance to a vantage fingerprint, and by the triangle
inequality only fingerprints close to the splitting radius can link across it,
so only those go to both sides.  Every link therefore lies whole within some
shard, where it is found by exact comparison.  The tree above the shards has a
bounded size; a shard that holds more than a few thousand fingerprints grows a
tree of its own inside its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.components import connected_components
from gridflow.llm.storage import free_name, stored

# Fingerprints compared with each other at once, about, and the sample a tree is built on.
SHARD_ROWS = 4096
TREE_SAMPLE = 50_000
# Fingerprints that one task takes at most, about (8 bytes each).
TASK_ROWS = 4_000_000
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of one text, as a signed number.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles
    count each time.  A text of fewer words is one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42))
    total, n = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, _HASHES_AT_ONCE), "<u8")):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
        n += len(part)
    return int(np.packbits(2 * total > n, bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, text: str, name: str, shingle: int) -> DataFrame:
    """Add the fingerprint of column ``text`` as the long column ``name``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return df.withColumn(name, of(F.col(text)))


class VantageTree:
    """Deals fingerprints to shards so that each pair within ``radius`` meets.

    Built on a sample that stands for ``rows`` fingerprints.  Splitting ends
    where a shard is small or the sample can't tell more of it.  A shard that no
    split makes smaller (a dense cluster), or that is too large for a task, is
    cut into blocks, and each pair of blocks becomes a shard of its own.
    """

    def __init__(self, sample: np.ndarray, rows: int, radius: int):
        self.radius, self.scale = radius, rows / max(1, len(sample))
        self.nodes: list[tuple] = []
        self.random = np.random.default_rng(7)
        self._build(sample)

    def _build(self, own: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        known = len(own) >= 32
        if len(own) * self.scale > SHARD_ROWS and known and (cut := self._cut(own)):
            vantage, limit, inner, outer = cut
            self.nodes[at] = (vantage, limit, self._build(inner), self._build(outer))
        else:
            most = SHARD_ROWS if known else TASK_ROWS
            self.nodes[at] = (max(1, int(np.ceil(len(own) * self.scale / most))),)
        return at

    def _cut(self, own: np.ndarray) -> tuple | None:
        """The split that leaves the fewest comparisons, if any saves enough."""
        best, least = None, 0.95
        for vantage in self.random.choice(own, 8):
            far = np.bitwise_count(own ^ vantage).astype(int)
            within = np.cumsum(np.bincount(far, minlength=65)) / len(own)
            for limit in np.unique(np.quantile(far, [0.35, 0.45, 0.5, 0.55, 0.65]).astype(int)):
                outer = 1 - (within[limit - self.radius] if limit >= self.radius else 0)
                if (cost := within[limit] ** 2 + outer**2) < least:
                    best, least = (vantage, limit, own[far <= limit], own[far > limit - self.radius]), cost
        return best

    def shards(self, prints: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Name and fingerprints of each shard that some of ``prints`` go to."""
        todo = [(0, prints)]
        while todo:
            at, own = todo.pop()
            if not len(own):
                continue
            if len(self.nodes[at]) > 1:
                vantage, limit, inner, outer = self.nodes[at]
                far = np.bitwise_count(own ^ vantage).astype(int)
                todo += [(inner, own[far <= limit]), (outer, own[far > limit - self.radius])]
            elif (blocks := self.nodes[at][0]) == 1:
                yield f"{at}", own
            else:
                block = (own * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(blocks)
                for i in range(blocks):
                    for j in range(i + 1, blocks):
                        yield f"{at}-{i}-{j}", own[(block == i) | (block == j)]


def _linked(prints: np.ndarray, radius: int) -> tuple[list, list]:
    """Each fingerprint that can reach a smaller one in the shard, and the smallest."""
    rest, nodes, roots = np.unique(prints), [], []
    while len(rest):
        root, todo, rest = rest[0], [rest[0]], rest[1:]
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                todo.extend(found)
                nodes.extend(found.view("i8").tolist())
                roots.extend([int(root.view("i8"))] * len(found))
    return nodes, roots


def _shard_links(prints: np.ndarray, radius: int) -> tuple[list, list]:
    """``_linked`` for a shard of any size: a large one is split by a tree first."""
    if len(prints) <= 4 * SHARD_ROWS:
        return _linked(prints, radius)
    sample = np.random.default_rng(11).choice(prints, min(len(prints), TREE_SAMPLE), replace=False)
    nodes, roots = [], []
    for _, own in VantageTree(sample, len(prints), radius).shards(prints):
        for all_of, some in zip((nodes, roots), _linked(own, radius)):
            all_of.extend(some)
    return nodes, roots


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (node, low) that join all fingerprints within ``radius`` bits.

    ``prints`` has one long column of distinct fingerprints.  The links span
    the groups; not every close pair has a link of its own.
    """
    rows = prints.count()
    share = min(1.0, TREE_SAMPLE / max(rows, 1))
    (name,) = prints.columns
    sample = prints.where(F.pmod(F.xxhash64(name), F.lit(1 << 62)) < int(share * (1 << 62))).limit(2 * TREE_SAMPLE)
    tree = VantageTree(np.array([r[0] for r in sample.toLocalIterator()], "i8").view("u8"), rows, radius)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, own in tree.shards(batch[name].to_numpy("i8").view("u8")):
                yield pd.DataFrame({"shard": shard, "fp": own.view("i8")})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        nodes, roots = _shard_links(shard["fp"].to_numpy("i8").view("u8"), radius)
        return pd.DataFrame({"node": nodes, "low": roots}, dtype="int64")

    return prints.mapInPandas(deal, "shard string, fp long").groupBy("shard").applyInPandas(link, "node long, low long")


def _grouped(df: DataFrame, key: str, text: str, shingle: int, radius: int) -> DataFrame:
    """(doc_id, fp, root, component_id) of each row; ``root`` names the group."""
    slim = df.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    own = stored(with_fingerprints(slim, "text", "fp", shingle).select("doc_id", "fp"), "fingerprints")
    prints = stored(own.groupBy("fp").agg(F.min("doc_id").alias("first")), "prints")
    roots = connected_components(fingerprint_links(prints.select("fp"), radius))
    placed = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", F.coalesce("low", "fp").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return own.join(placed.join(least, "root").select("fp", "root", "component_id"), "fp")


def simhash_groups(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints link at ``radius`` bits or fewer.

    Returns one row per row of ``df``: the key, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest key reachable over links.  Null
    and empty texts have fingerprint 0 and link like any other; rows without a
    key belong to their group but name it only where no row has one (then
    ``component_id`` is null).
    """
    return _grouped(df, key, text, shingle, radius).select(
        F.col("doc_id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one row of each group, with the columns of ``df``.

    The row of the smallest key stays.  Where that key repeats, or no row of
    the group has a key, one of its rows with the smallest fingerprint stays.
    """
    groups = stored(_grouped(df, key, text, shingle, radius), "groups")
    chosen = groups.where("doc_id <=> component_id").groupBy("root").agg(F.first("doc_id").alias("id"), F.min("fp").alias("fp"))
    chosen = chosen.join(groups.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("rows")), "id", "left")
    alone = chosen.where("rows = 1").select(F.col("id").alias(key))
    once = df.join(alone, key, "left_semi").select(df.columns)
    repeated = stored(chosen.where("id is null or rows > 1").select("id", F.col("fp").alias("print")), "repeated")
    if repeated.isEmpty():
        return once
    fp = free_name(df, "fp")
    again = df.join(repeated, df[key].eqNullSafe(repeated["id"]), "left_semi")
    again = with_fingerprints(again, text, fp, shingle).dropDuplicates([key, fp])
    return once.union(again.join(repeated, again[key].eqNullSafe(repeated["id"]) & (again[fp] == repeated["print"]), "left_semi").select(df.columns))
