"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a string of random hashes, the signs of projections, and
sorts by label and string.  Vectors at a small angle share long prefixes and so come to
lie near each other; each is compared with those before it in a bounded window.

Where vectors crowd, as in a narrow topic, many share such prefixes and fill the window.
So each pass also measures how many signs a near vector must share to be sure of a place
in the window.  Vectors for which all passes together leave too high a chance of a missed
neighbour are compared with each other exactly, block against block.

Pairs with a cosine of ``cosine`` or more are joined into components.  Last,
the links inside each component are counted exactly, block against block, so a count
does not depend on the windows.

Only vectors with equal labels are compared.  Vectors without a label, null, of length
zero or with a component that is null or not finite link with nothing and stay.  Equal
vectors under different ids are linked.  Repeated rows of one id count as one vector
each; the id is kept if it is the smallest of its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.components import components
from farebox.llm.tables import read

COSINE = 0.93
#: Vectors before each one that it is compared with in a pass.
WINDOW = 64
#: Rows compared together; a row also meets the window before its block.
BLOCK = 4096
#: Chance, for a pair just at the limit, to be missed by all passes.
MISSED = 1e-4
#: Random hashes of a string.
SIGNS = 62


def _agree(cosine: float) -> float:
    """The chance that two vectors of this cosine lie on one side of a random plane."""
    return 1 - math.acos(cosine) / math.pi


def passes_for(rows: int, cosine: float = COSINE, window: int = WINDOW) -> int:
    """Passes that find a pair at the limit but for the chance ``MISSED``, if vectors are spread evenly.

    A pair is sure to share a window once it agrees in as many signs as it takes to
    leave ``window`` of ``rows`` vectors.
    """
    signs = max(1, math.ceil(math.log2(max(2, rows / window))) + 1)
    return math.ceil(math.log(MISSED) / math.log1p(-(_agree(cosine) ** signs)))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codes(vectors: pd.Series, passes: int) -> list[list[int]]:
    """For each vector one number of ``SIGNS`` bits for each pass."""
    x = np.array(vectors.tolist(), dtype=np.float64)
    powers = 1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64)
    codes = [
        (x @ np.random.default_rng(k).standard_normal((x.shape[1], SIGNS)) > 0) @ powers for k in range(passes)
    ]
    return np.column_stack(codes).tolist()


def _shared_signs(codes: np.ndarray, apart: int) -> np.ndarray:
    """For each of some sorted codes, the first signs shared with one ``apart`` places away; -1 if there is none."""
    shared = np.full(len(codes), -1)
    if len(codes) > apart:
        found = SIGNS - np.frexp((codes[apart:] ^ codes[:-apart]).astype(np.float64))[1]
        shared[apart:] = found
        shared[:-apart] = np.maximum(shared[:-apart], found)
    return shared


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deals each group to blocks that meet every other one once, each pair of blocks in a task of its own."""
    sizes = members.groupBy(group).agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = members.join(sizes, group).select("*", blocks.alias("blocks"), F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("own"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "vec_id", F.xxhash64(group, "label").alias("group"), "embedding", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).withColumn("part", F.pmod("group", F.lit(1 << 12)).cast("int"))


def _near_in_blocks(rows: pd.DataFrame, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of some rows of a pair of blocks, and of all they may meet, with which of these are near."""
    for _, same in rows.groupby(["group", "low", "high"]).indices.items():
        x, own = _unit(rows["embedding"].iloc[same]), rows["own"].to_numpy()[same]
        across = rows["low"].iloc[same[0]] != rows["high"].iloc[same[0]]
        for at in range(0, len(same), 512):
            near = x[at : at + 512] @ x.T >= cosine
            if across:
                near &= own[at : at + 512, None] != own[None, :]
            else:
                near[np.arange(len(near)), np.arange(at, at + len(near))] = False
            yield same[at : at + 512], same, near


def link_vectors(vectors: DataFrame, cosine: float = COSINE, window: int = WINDOW) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``."""
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0)
    )
    usable = F.coalesce(usable, F.lit(False))
    # Vectors of another dimension than their neighbours cannot be compared with them.
    ready = rows.where(usable).withColumn("label", F.struct("label", F.size("embedding").alias("size"))).checkpoint()
    largest = ready.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = passes_for(largest, cosine, window)

    @F.pandas_udf("array<long>")
    def codes(batch: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(batch), dtype=object)
        for _, part in batch.groupby(batch.map(len)):
            for i, found in zip(part.index, _codes(part, passes), strict=True):
                out[i] = found
        return out

    order = ("pass", "label", "code", "vec_id")
    ordered = (
        ready.select("vec_id", "label", "embedding", F.posexplode(codes("embedding")).alias("pass", "code"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("vec_id", "pass", "label", "code", "embedding", F.monotonically_increasing_id().alias("at"))
        .checkpoint()
    )
    # The high bits of "at" number the partition, the low 33 the row in it.
    part = F.shiftright("at", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    starts = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)
    block = F.floor(F.col("place") / BLOCK)
    # One row of starts for each partition of the sort, so broadcasting them is safe.
    windows = (
        ordered.withColumn("part", part)
        .join(F.broadcast(starts), "part")
        .select("vec_id", F.struct("pass", "label").alias("run"), "code", "embedding", place.alias("place"))
        .withColumn("block", F.explode(F.when(F.col("place") % BLOCK >= BLOCK - window, F.array(block, block + 1)).otherwise(F.array(block))))
        .select("vec_id", F.xxhash64("run").alias("run"), "code", "embedding", "place", "block")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        ids, codes = group["vec_id"].to_numpy(), group["code"].to_numpy()
        found, shared = [], np.full(len(group), -1)
        for _, same in group.groupby("run").indices.items():
            x = _unit(group["embedding"].iloc[same])
            shared[same] = _shared_signs(codes[same], window)
            for at in range(0, len(same), window):
                back = max(0, at - window)
                near = x[at : at + window] @ x[back : at + window].T >= cosine
                i, j = np.nonzero(near)
                i, j = i + at, j + back
                # One link to the first near neighbour of the window is enough to join them all.
                earlier = (j < i) & (i - j <= window)
                i, j = i[earlier], j[earlier]
                found.append(np.column_stack([ids[same[i]], ids[same[j]]]))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        links = pd.DataFrame(_spanning(pairs), columns=["a", "b"])
        crowd = pd.DataFrame({"a": ids, "b": group["run"].to_numpy(), "signs": shared})
        return pd.concat([links.assign(signs=-1, link=True), crowd[shared >= 0].assign(link=False)])

    compared = windows.groupBy("block").applyInPandas(compare, "a long, b long, signs int, link boolean").checkpoint()
    # A near vector that shares one sign more than the last in the window is sure to be inside.
    missed = F.log1p(-F.pow(F.lit(_agree(cosine)), F.col("signs") + 1))
    crowded = (
        compared.where("not link").groupBy("a", "b").agg(F.max("signs").alias("signs"))
        .groupBy("a").agg(F.count("*").alias("passes"), F.sum(missed).alias("missed"))
        .where((F.col("passes") >= passes) & (F.col("missed") > math.log(MISSED))).select(F.col("a").alias("vec_id"))
    )

    def link_blocks(group: pd.DataFrame) -> pd.DataFrame:
        ids, found = group["vec_id"].to_numpy(), [np.zeros((0, 2), np.int64)]
        for some, every, near in _near_in_blocks(group, cosine):
            i, j = np.nonzero(near)
            found.append(_spanning(np.column_stack([ids[some[i]], ids[every[j]]])))
        return pd.DataFrame(_spanning(np.concatenate(found)), columns=["a", "b"])

    close = _in_blocks(ready.join(crowded, "vec_id", "left_semi"), "label")
    links = compared.where("link").select("a", "b").union(
        close.groupBy("part", "low", "high").applyInPandas(link_blocks, "a long, b long")
    )
    roots = components(links).checkpoint()

    members = ready.join(roots, ready["vec_id"] == roots["node"]).select("vec_id", "root", "label", "embedding")
    met = _in_blocks(members, "root")

    def count_links(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(group), np.int64)
        for some, _, near in _near_in_blocks(group, cosine):
            counts[some] = near.sum(axis=1)
        return pd.DataFrame({"vec_id": group["vec_id"], "links": counts})

    counted = (
        met.groupBy("part", "low", "high").applyInPandas(count_links, "vec_id long, links long")
        .groupBy("vec_id").agg(F.sum("links").alias("links"))
    )
    found = roots.join(counted, roots["node"] == counted["vec_id"], "left").select("node", "root", "links")
    return rows.select("vec_id").join(found, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("root").isNull() | (F.col("root") == F.col("vec_id")), F.lit(True)).alias("kept"),
    )


def _spanning(pairs: np.ndarray) -> np.ndarray:
    """Links of each vector with the smallest of its group, for pairs of one block."""
    ids, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        # Whole groups move, not only the vectors of a pair.
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return np.column_stack([ids[moved], ids[root[moved]]]).astype(np.int64)


def dedup_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and survivor of every vector."""
    return link_vectors(read(spark, data_dir, "embeddings"))
