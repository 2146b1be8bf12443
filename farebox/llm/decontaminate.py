"""Benchmark passages inside documents, found by spaced seeds.

A seed hashes the words under a fixed mask and ignores those between, so a passage is
found although single words were replaced.  Items and documents are hashed at every
word.  Where hashes meet, item and document are laid side by side: a document is
contaminated where, of ``OVERLAP`` words in a row (of the whole item if it is shorter),
at most ``REPLACED`` differ.  The masks are chosen so that wherever the replaced words
stand, one mask at one place avoids them all, so no such passage is missed.

Items of fewer than ``SHORT`` words say too little once words are replaced: their seed
is the whole item, and only exact copies count.  An item of one common word is thus
found wherever that word stands.  Such a copy is reported, but documents are only dropped
for it where it fills a whole line.

Words are compared in lower case without punctuation.  In scripts that put no spaces
between words, each character is a word.  Null and empty texts match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read, text_or_empty

OVERLAP = 13
REPLACED = 2
#: Items with fewer words are only found as exact copies.
SHORT = 8
#: Word positions that each seed looks at.  In ``OVERLAP`` words, any ``REPLACED`` leave one of these whole.
MASKS = ((0, 1, 3, 5, 6, 7), (0, 1, 2, 8, 10, 11))
#: The same for ``SHORT`` words; used for items that are shorter than ``OVERLAP``.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 3, 4), (0, 1, 6, 7))
#: Characters of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}])"
#: Benchmark seeds, or keys of texts with a hit, up to which they are broadcast; beyond, both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def words(text: str | Column) -> Column:
    """Lower-case words without punctuation."""
    plain = F.translate(F.lower(text_or_empty(text)), ".,;:!?\"'()[]{}*_`。、，．；：！？「」『』（）", "")
    return F.filter(F.split(F.regexp_replace(plain, UNSPACED, " $1 "), r"[\s ]+"), lambda word: word != "")


def masks_for(length: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find an item of so many words."""
    if length < SHORT:
        return (tuple(range(length)),)
    return SHORT_MASKS if length < OVERLAP else MASKS


def _seeded(rows: DataFrame, key: str, masks: dict[tuple[int, ...], list[int]], own: bool) -> DataFrame:
    """``key, length, at, seed``: the hash under each mask at every word.

    ``masks`` holds the lengths of the items that each mask is for, cut at ``OVERLAP``.
    With ``own``, rows are items and only have the seeds of their length.
    """
    hashed = rows.where(F.size("words") > 0).select(key, F.transform("words", lambda word: F.xxhash64(word)).alias("hashed"))
    size, at = F.size("hashed"), F.col("at")

    def seed(number: int, mask: tuple[int, ...], lengths: list[int]) -> Column:
        fits = at + mask[-1] < size
        if own:
            fits &= F.least(size, F.lit(OVERLAP)).isin(lengths)
        return F.when(fits, F.xxhash64(F.lit(number), *(F.get("hashed", at + k) for k in mask)))

    found = F.array(*(seed(number, *mask) for number, mask in enumerate(masks.items())))
    placed = hashed.select(key, "hashed", size.alias("length"), F.explode(F.sequence(F.lit(0), size - 1)).alias("at"))
    return placed.select(key, "length", "at", F.explode(found).alias("seed")).where("seed is not null")


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text_key, item_id, start, matched``: contaminated texts by the hash of their text.

    ``start`` is the word of the document that the item's first word lies on, and
    ``matched`` how many words are the same.
    """
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(OVERLAP))).distinct().collect())
    masks = {mask: [n for n in lengths if mask in masks_for(n)] for length in lengths or [OVERLAP] for mask in masks_for(length)}
    wanted = _seeded(items, "item_id", masks, own=True).select(
        "item_id", F.col("at").alias("item_at"), "seed", (F.col("length") < SHORT).alias("short")
    ).checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = documents.select(F.xxhash64("text").alias("text_key"), words("text").alias("words"))
    # Of a short item, whose hits are all exact copies, only the first in each text travels.
    start = F.col("at") - F.col("item_at")
    hits = (
        _seeded(texts, "text_key", masks, own=False).drop("length")
        .join(wanted, "seed")
        .groupBy("text_key", "item_id", F.when(~F.col("short"), start).alias("place"))
        .agg(F.min(start).alias("start"))
        .drop("place")
        .checkpoint()
    )
    # Only texts with a hit are read again, and each is laid beside the items that it met.
    hit_keys = hits.select("text_key").distinct().checkpoint()
    if hit_keys.count() <= BROADCAST_ROWS:
        hit_keys = F.broadcast(hit_keys)
    hit_texts = texts.join(hit_keys, "text_key", "left_semi").dropDuplicates(["text_key"])
    beside = (
        hits.join(hit_texts, "text_key")
        .join(items.withColumnRenamed("words", "item_words"), "item_id")
        .select(
            "text_key", "item_id", "start",
            F.transform("item_words", lambda word, i: F.coalesce((word == F.get("words", F.col("start") + i)).cast("int"), F.lit(0))).alias("same"),
        )
    )
    width = F.least(F.size("same"), F.lit(OVERLAP))
    replaced = F.when(width < SHORT, 0).otherwise(REPLACED)
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    alike = F.exists(
        F.sequence(F.lit(1), F.size("same") - width + 1),
        lambda i: total(F.slice("same", i, width)) >= width - replaced,
    )
    return beside.where(alike).select("text_key", "item_id", "start", total(F.col("same")).alias("matched"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, matched``: the best match of every contaminated document and item."""
    found = find_passages(documents, benchmark)
    best = found.groupBy("text_key", "item_id").agg(F.max(F.struct("matched", -F.col("start"))).alias("best"))
    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"))
        .join(best, "text_key")
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.matched").alias("matched"))
        .distinct()
    )


def copied_lines(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text_key`` of texts in which a benchmark item fills a whole line."""
    items = benchmark.select(words("text").alias("line")).where(F.size("line") > 0).distinct().checkpoint()
    if items.count() <= BROADCAST_ROWS:
        items = F.broadcast(items)
    lines = documents.select(F.xxhash64("text").alias("text_key"), F.explode(F.split(text_or_empty(), r"[\n\r]+")).alias("line"))
    return lines.select("text_key", words(F.col("line")).alias("line")).join(items, "line", "left_semi").select("text_key")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with all their columns.

    Items of fewer than ``SHORT`` words, such as "Yes", count only where they fill a line.
    """
    long = F.size(words("text")) >= SHORT
    found = find_passages(documents, benchmark.where(long)).select("text_key")
    short = benchmark.where(~long & (F.size(words("text")) > 0))
    if not short.isEmpty():
        found = found.union(copied_lines(documents, short))
    found = found.select(F.col("text_key").alias("contaminated_key")).distinct()
    return documents.join(found, F.xxhash64(documents["text"]) == found["contaminated_key"], "left_anti")


def find_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark."""
    return contaminated_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
