"""Exact near-duplicate vectors, compared cell by cell.

Vectors of a label are dealt to the nearest of some pivots.  One that is
similar to a vector of another cell can't lie far beyond the border between
the two, so each vector also visits the cells whose border it is close to, and
every similar pair meets.  Cells that hold many vectors are compared in blocks,
each pair of blocks in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.components import connected_components
from gridflow.llm.storage import stored

# Vectors of a cell, about, and of a block that is compared with another at once.
BLOCK = 2048
# Pivots of one label at most; with more vectors the cells grow, and are cut into more blocks.
PIVOTS = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_cells(vectors: DataFrame, least: float) -> DataFrame:
    """Add ``home``, the vector's own cell, and ``visits``, all cells that may
    hold vectors similar to it, its own included."""
    sizes = vectors.groupBy("kind").count().where(F.col("count") > BLOCK)
    share = F.least(F.lit(PIVOTS), F.ceil(F.col("count") / BLOCK)) / F.col("count")
    chosen = vectors.join(F.broadcast(sizes), "kind").where(F.pmod(F.xxhash64("node", F.lit("pivot")), F.lit(1 << 30)) < share * (1 << 30))
    pivots = {kind: _unit(rows["vector"]) for kind, rows in chosen.select("kind", "vector").toPandas().groupby("kind")}
    reach = np.sqrt(max(0.0, 2 - 2 * least))

    @F.pandas_udf("home int, visits array<int>")
    def cells(kinds: pd.Series, rows: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"home": 0, "visits": [[0]] * len(rows)}, index=rows.index)
        for kind, own in rows.groupby(kinds):
            if kind not in pivots:
                continue
            centres = pivots[kind]
            for at in range(0, len(own), 512):
                part = own.iloc[at : at + 512]
                near = _unit(part) @ centres.T
                home = near.argmax(1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
                visits = near >= near.max(1, keepdims=True) - reach * apart - 1e-6
                visits[np.arange(len(part)), home] = True
                out.loc[part.index, "home"] = home
                out.loc[part.index, "visits"] = pd.Series([np.flatnonzero(v) for v in visits], index=part.index)
        return out

    return vectors.withColumn("cells", cells("kind", "vector")).select("*", "cells.*").drop("cells")


def _links(vectors: DataFrame, least: float) -> DataFrame:
    """(node, links, low): parts of each vector's number of similar ones, itself
    included and ``copies`` counted each, and links that join all similar ones."""
    placed = stored(_with_cells(vectors, least), "cells")
    visitors = placed.select("kind", F.explode("visits").alias("cell"), "node", "vector", "copies")
    owners = placed.select("kind", F.col("home").alias("cell"), "node", "vector", "copies")
    blocks = F.ceil(F.count("*") / BLOCK)
    rows, columns = (side.groupBy("kind", "cell").agg(blocks.alias(name)) for side, name in ((owners, "rows"), (visitors, "columns")))
    sizes = stored(rows.join(columns, ["kind", "cell"]), "sizes")
    shared = F.pmod(F.xxhash64("kind", "cell"), F.lit(placed.count() // BLOCK + 1)).cast("string")
    large = F.col("rows") * F.col("columns") > 1

    def dealt(some: DataFrame, own: str, other: str, visiting: bool) -> DataFrame:
        """Each vector goes to one block of its side, and meets all of the other."""
        some = some.join(sizes, ["kind", "cell"]).withColumns({own + "_at": F.pmod(F.xxhash64("node"), F.col(own)), "place": F.when(large, F.concat_ws("/", "kind", "cell")).otherwise(shared)})
        some = some.withColumn(other + "_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        return some.select("kind", "cell", "node", "vector", "copies", "place", "rows_at", "columns_at", F.lit(visiting).alias("visiting"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"node": [], "links": [], "low": []}, dtype="i8")]
        for _, cell in part.groupby(["kind", "cell"], sort=False):
            first, second = cell[~cell["visiting"]], cell[cell["visiting"]]
            if first.empty or second.empty:
                continue
            near = _unit(first["vector"]) @ _unit(second["vector"]).T >= least
            nodes = [side["node"].to_numpy("i8") for side in (first, second)]
            lows = [own.copy() for own in nodes]
            a, b = np.nonzero(near)
            while True:  # hang all that are linked here on the smallest, and send only that
                before = lows[0].copy(), lows[1].copy()
                np.minimum.at(lows[0], a, lows[1][b])
                np.minimum.at(lows[1], b, lows[0][a])
                if (before[0] == lows[0]).all() and (before[1] == lows[1]).all():
                    break
            out.append(pd.DataFrame({"node": nodes[0], "links": near @ second["copies"].to_numpy(), "low": lows[0]}))
            moved = lows[1] < nodes[1]
            out.append(pd.DataFrame({"node": nodes[1][moved], "links": 0, "low": lows[1][moved]}))
        return pd.concat(out)

    met = dealt(owners, "rows", "columns", False).union(dealt(visitors, "columns", "rows", True))
    return met.groupBy("place", "rows_at", "columns_at").applyInPandas(compare, "node long, links long, low long")


def near_duplicates(df: DataFrame, least: float, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of the same label with a cosine of ``least`` or more.

    Returns one row per row of ``df``: the key, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest key reachable, itself
    included) and ``kept`` (whether that is its own key).  Vectors that are
    null, zero, or hold null or non-finite numbers, and those without a label,
    link with nothing; so do vectors of different lengths.  Repeated rows link
    with each other.
    """
    v = F.col(vector)
    fine = F.col(label).isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = df.select(F.col(key).alias("id"), F.col(label).cast("long").alias("label"), v.alias("vector"), F.coalesce(fine, F.lit(False)).alias("fine"))
    rows = rows.withColumns({"one": F.xxhash64("label", "vector"), "two": F.xxhash64("vector", F.lit(1), "label")})
    alone = rows.where("not fine").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    # Equal vectors are compared once.
    distinct = rows.where("fine").groupBy("one", "two").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    kind = F.concat_ws("/", "label", F.size("vector")).alias("kind")
    links = stored(_links(distinct.select(kind, "node", "vector", "copies"), least), "compared")
    counts = links.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    roots = connected_components(links.select("node", "low"))
    grouped = distinct.select("node", "one", "two", "id").join(roots, "node", "left").withColumn("low", F.coalesce("low", "node"))
    least_ids = grouped.groupBy("low").agg(F.min("id").alias("least"))
    grouped = grouped.join(least_ids, "low").join(counts, "node").select("one", "two", F.col("least").alias("id"), "n_links")
    linked = rows.where("fine").select("id", "one", "two").join(grouped.withColumnRenamed("id", "component_id"), ["one", "two"])
    out = linked.select("id", "n_links", "component_id").union(alone)
    return out.select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
