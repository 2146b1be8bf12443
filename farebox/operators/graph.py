"""Zone flow graphs: weighted PageRank and connected components.

Nodes are the zones of the lookup table, so the node set is bounded by that
table; edges are trip counts between zones, bounded by the square of it.
Both algorithms iterate as DataFrame joins with the rank or label table
broadcast, and cut lineage with ``checkpoint()`` every few rounds so the plan
stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import DEFAULT_BROADCAST_ROWS, maybe_broadcast

CHECKPOINT_EVERY = 8


def zone_edges(staged: DataFrame, nodes: DataFrame) -> DataFrame:
    """Trip counts ``w`` from pickup zone ``src`` to dropoff zone ``dst``,
    keeping only zones of ``nodes``."""
    ids = nodes.select(F.col("location_id"))
    counts = staged.groupBy(
        F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).alias("w"))
    small = maybe_broadcast(ids)
    return (
        counts.join(small.withColumnRenamed("location_id", "src"), "src", "left_semi")
        .join(small.withColumnRenamed("location_id", "dst"), "dst", "left_semi")
        .select("src", "dst", "w")
    )


def _hint(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    max_iterations: int = 200,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Weighted PageRank: ``r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/out(a)
    + dangling mass / N)``.  Returns ``location_id, flow_rank``; ranks sum to 1.

    Iterates until the L1 change of a round falls below ``tolerance`` and fails if
    ``max_iterations`` rounds do not get there.  The
    rank table has one row per node and is broadcast only when the node
    count is proven small.
    """
    ids = nodes.select("location_id").distinct().checkpoint()
    n = ids.count()
    small = n <= DEFAULT_BROADCAST_ROWS
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    has_out = out.select(F.col("src").alias("location_id"), F.lit(True).alias("has_out"))
    ranks = ids.join(_hint(has_out, small), "location_id", "left").select(
        "location_id",
        F.coalesce("has_out", F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("rank"),
    ).checkpoint()
    everyone = Window.partitionBy()
    for i in range(1, max_iterations + 1):
        # Rank held by zones without outgoing trips is spread over all zones.
        with_dangling = ranks.withColumn(
            "dangling", F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).over(everyone)
        )
        flow = (
            transitions.join(_hint(ranks.select(F.col("location_id").alias("src"), "rank"), small), "src")
            .groupBy(F.col("dst").alias("location_id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        new_ranks = with_dangling.join(_hint(flow, small), "location_id", "left").select(
            "location_id",
            "has_out",
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("dangling") / F.lit(n))).alias("rank"),
        )
        if i % CHECKPOINT_EVERY == 0 or i == max_iterations:
            new_ranks = new_ranks.checkpoint()
            change = (
                new_ranks.alias("a").join(ranks.alias("b"), "location_id")
                .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
            )
            ranks = new_ranks
            if change is None or change < tolerance:
                break
        else:
            ranks = new_ranks
    else:
        raise RuntimeError(f"ranks still changed after {max_iterations} rounds; raise max_iterations or tolerance")
    return ranks.select("location_id", F.col("rank").alias("flow_rank"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``links`` holds undirected pairs ``(a, b)``.  Labels propagate as minimum
    over neighbours until no label changes.
    """
    ids = nodes.select("location_id").distinct().checkpoint()
    small = ids.count() <= DEFAULT_BROADCAST_ROWS
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = ids.select("location_id", F.col("location_id").alias("component_id")).checkpoint()
    changed = 1
    while changed:
        proposals = (
            both.join(_hint(labels.select(F.col("location_id").alias("a"), "component_id"), small), "a")
            .groupBy(F.col("b").alias("location_id"))
            .agg(F.min("component_id").alias("proposed"))
        )
        new_labels = labels.join(_hint(proposals, small), "location_id", "left").select(
            "location_id", F.least("component_id", F.coalesce("proposed", "component_id")).alias("component_id")
        ).checkpoint()
        changed = (
            new_labels.alias("n").join(labels.alias("o"), "location_id")
            .where(F.col("n.component_id") != F.col("o.component_id")).limit(1).count()
        )
        labels = new_labels
    return labels
