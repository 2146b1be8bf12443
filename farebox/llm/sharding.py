"""Shards that follow a Hilbert curve through the documents' metadata.

Language, source and size are quantised into 16 steps each, holding about equal
numbers of documents.  Documents are sorted by the place of their cell on a Hilbert
curve, and the order is cut into runs whose row counts differ by one at most.  A
shard then covers a small box of the metadata, so a reader that filters on any of
the three can skip most files by their column ranges.

Equal texts lie next to each other: a text's cell is that of the smallest language
and source among its copies.  Only a group across a cut spans several shards.

Null texts have size 16 and count as one group of empty texts; null languages and
sources come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.tables import read, text_or_empty

#: Bits of each quantised dimension.
BITS = 4
#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def hilbert_index(point: tuple[int, ...], bits: int = BITS) -> int:
    """The place of a cell on the Hilbert curve, by Skilling's transposed form (2004)."""
    x = list(point)
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(n):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                t = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= t
                x[i] ^= t
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t, q = 0, top
    while q > 1:
        if x[n - 1] & q:
            t ^= q - 1
        q >>= 1
    index = 0
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | ((x[i] ^ t) >> bit & 1)
    return index


def _as_number(text: Column) -> Column:
    """A number that sorts like the first seven bytes of a string; null is -1."""
    head = F.rpad(F.substring(F.hex(F.encode(text, "UTF-8")), 1, 14), 14, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("long"), F.lit(-1))


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: the run of the curve each document falls in."""
    text = text_or_empty()
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        _as_number(F.col("lang")).alias("lang"),
        _as_number(F.col("source")).alias("source"),
    )
    groups = rows.groupBy("text_key").agg(
        F.min("lang").alias("lang"), F.min("source").alias("source"), F.first("size").alias("group_size")
    )
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    dimensions = ("lang", "source", "size")
    cuts = rows.agg(*(F.percentile_approx(c, steps, 10_000).alias(c) for c in dimensions)).first()
    cell = F.lit(0)
    for name, column in zip(dimensions, ("lang", "source", "group_size"), strict=True):
        step = F.size(F.filter(F.array(*map(F.lit, cuts[name] or [])), lambda cut, v=F.col(column): cut < v))
        cell = cell * (1 << BITS) + step
    side = range(1 << BITS)
    curve = F.lit([hilbert_index((x, y, z)) for x in side for y in side for z in side])
    placed = rows.select("doc_id", "size", "text_crc32", "text_key").join(
        groups.select("text_key", F.get(curve, cell).alias("place")), "text_key"
    )
    # Ids hash apart copies of one text, so a large group is dealt to many tasks.
    order = ("place", "text_key", F.xxhash64("doc_id", "size"), "doc_id")
    ordered = (
        placed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "size", "text_crc32", F.monotonically_increasing_id().alias("at"))
        .checkpoint()
    )
    # The high bits number the partition, the low 33 the row in it.
    ordered = ordered.select("*", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("row"))
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows"))
    starts = parts.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("start"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    position = F.col("start") + F.col("row")
    # One row of starts for each partition of the sort, so broadcasting them is safe.
    return (
        ordered.join(F.broadcast(starts), "part")
        .select("doc_id", "size", "text_crc32", "total", position.alias("position"))
        .withColumn("shard", F.expr(f"position * {shards} div total"))
        .withColumn("slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}"))
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
    )


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    return assign_shards(read(spark, data_dir, "documents"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
