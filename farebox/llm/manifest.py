"""A Merkle manifest of a document table: one root that vouches for every row.

Each row is a leaf.  The leaves of a source, in the order of their ids, form a tree
whose runs of three nodes hash into their parent; the sources' roots, in the order of
their names, form the tree above them.  Whoever knows the root can check one row with
its witness, the siblings on its way up, and needs no other row.

Leaves are appended in aligned blocks, each by one task.  A node that joins an open
subtree gets a partial witness, and every run that completes extends the witnesses
below it.  The roots of blocks are appended to the next blocks in the same way, so a
source of any size takes a few short rounds and no task sees more than one block.

Null values hash as ``-``, and an empty text as ``0:``.  Null sources form one tree, the first.
Rows with equal ids follow each other by their leaf, so the result doesn't depend on
partitions.  An empty table gives no rows.  Columns that are not part of a leaf are ignored.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.tables import read

#: Nodes that hash into one parent.
RUN = 3
#: Levels that one task appends at once: a block has up to 3^8 nodes.
BLOCK_LEVELS = 8

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return sha256("".join(parts).encode()).hexdigest()


class Appender:
    """A hash tree that grows by appending nodes and keeps their witnesses.

    ``witnesses[i]`` lists, level by level, the digests left and right of node ``i``'s way up.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self.open: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, node, [len(self.witnesses) - 1])

    def _add(self, level: int, node: str, below: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((node, below))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        for i, (_, below) in enumerate(run):
            siblings = ["".join(nodes[:i]), "".join(nodes[i + 1 :])]
            for leaf in below:
                self.witnesses[leaf] += siblings
        self._add(level + 1, digest(*nodes), [leaf for _, below in run for leaf in below])

    def close(self, levels: int | None = None) -> str:
        """Completes all open runs and returns the node on top.

        The tree ends at its first single node, or ``levels`` above the leaves if it is
        one block of a larger tree.
        """
        level = 0
        while level != levels:
            if levels is None and len(self.open[level]) == 1 and not any(self.open[level + 1 :]):
                break
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def fold(node: str, witness: list[str]) -> str:
    """The root that a node and its witness lead to."""
    for left, right in zip(witness[::2], witness[1::2], strict=True):
        node = digest(left, node, right)
    return node


def _grown(nodes: pd.DataFrame, levels: int) -> tuple[str, list[list[str]]]:
    """Top and witnesses of one block, whose rows are sorted by ``at``."""
    tree = Appender()
    for node in nodes["node"]:
        tree.append(node)
    top = tree.close(levels if nodes["total"].iloc[0] > RUN**levels else None)
    return top, tree.witnesses


def leaf(text: Column) -> Column:
    """The leaf of a row that holds ``text``: every field with its length in bytes."""
    fields = []
    for name in LEAF_FIELDS:
        value = text if name == "text" else F.col(name).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's place ``at`` in its ``tree`` and the tree's ``total``.

    A range sort deals a large tree to many tasks; only row counts of partitions meet.
    """
    rows = (
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("row", 33))
        .checkpoint()
    )
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    parts = parts.select(
        "tree",
        "part",
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("total"),
    )
    return rows.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"at div {RUN**levels}"))


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The tops of all blocks, as the nodes ``tree, at, total, node`` to append next."""

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        node, _ = _grown(rows.sort_values("at"), levels)
        total = -(-int(rows["total"].iloc[0]) // RUN**levels)
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "total": [total], "node": [node]})

    blocks = in_blocks(nodes.select("tree", "at", "total", "node"), levels)
    return blocks.groupBy("tree", "block").applyInPandas(top, "tree string, at long, total long, node string")


def witnessed(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """``tree, at, root, witness`` of nodes whose largest tree has ``largest`` of them."""
    columns = "tree string, at long, root string, witness array<string>"

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        root, witnesses = _grown(rows, levels)
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "root": root, "witness": witnesses})

    def extend(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        grown, above = grow(rows), above.iloc[0]
        grown["witness"] = [w + list(above["witness"]) for w in grown["witness"]]
        return grown.assign(root=above["root"])

    if largest <= RUN**levels:
        return nodes.groupBy("tree").applyInPandas(grow, columns)
    above = witnessed(block_roots(nodes, levels), -(-largest // RUN**levels), levels)
    blocks = in_blocks(nodes.select("tree", "at", "total", "node"), levels)
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "at")).applyInPandas(extend, columns)


def prove(documents: DataFrame, claimed_text: Column, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Builds the manifest of ``documents`` and checks rows that claim to be in it.

    Returns for each document its ``leaf``, the ``subroot`` of its source, the ``root``, its
    ``witness``, and the ``folded_root`` that its row leads to with ``claimed_text`` as text.
    One task appends ``levels`` levels at a time.
    """
    leaves = documents.select(
        # Sorts like the sources by their bytes, with null first.
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string"))).alias("tree"),
        "doc_id",
        leaf(F.col("text")).alias("node"),
        leaf(claimed_text).alias("claimed"),
    )
    leaves = numbered(leaves, "doc_id", "node")
    largest = leaves.agg(F.max("total")).first()[0] or 0
    blocks = witnessed(block_roots(leaves, levels), -(-largest // RUN**levels), levels).checkpoint()

    subroots = blocks.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"))
    sources = numbered(subroots, "name")
    top = witnessed(sources, sources.count(), levels)
    sources = sources.select("at", F.col("name").alias("tree"), F.col("node").alias("subroot")).join(
        top.select("at", "root", F.col("witness").alias("top_witness")), "at"
    )
    above = blocks.select("tree", "at", "witness").join(sources.drop("at"), "tree")
    above = above.withColumn("witness", F.concat("witness", "top_witness")).drop("top_witness")

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("at"), above.iloc[0]
        _, witnesses = _grown(rows, levels)
        witnesses = [w + list(above["witness"]) for w in witnesses]
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "leaf": rows["node"],
                "subroot": above["subroot"],
                "root": above["root"],
                "witness": witnesses,
                "folded_root": [fold(c, w) for c, w in zip(rows["claimed"], witnesses, strict=True)],
            }
        )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        in_blocks(leaves, levels)
        .groupBy("tree", "block")
        .cogroup(above.groupBy("tree", "at"))
        .applyInPandas(
            finish,
            f"doc_id {id_type}, leaf string, subroot string, root string, witness array<string>, folded_root string",
        )
    )


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, tried on rows half of which lost their line breaks.

    A row whose text was changed leads to another root and is not verified.
    """
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    claimed = F.when(tampered, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return prove(read(spark, data_dir, "documents"), claimed).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("witness", ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
