"""Exact Jaccard self-join of texts on word n-grams, with set-relation skipping.

A text is the set of its hashed ``WORDS``-grams.  Equal sets go on as one.  All sets order
their n-grams alike, common ones last.  Linked sets then share some of the first n-grams
of either, so only that prefix goes into inverted lists.  A table of bits, made before, tells which
n-grams several sets have there: others don't travel, and sets with too few of them are done.
The order decides the cost alone: no link is lost.

* Lists with the same smallest set are joined, so near copies, which share most of their
  lists, meet once instead of once for each n-gram.
* A group is split by size, since linked sets have similar sizes, and large groups are dealt
  in blocks of which every two meet.
* First only sketches meet: bits that differ in no more places than the sets do.  A set travels
  whole only to groups where its sketch is close enough to one that it isn't connected with yet.
* Within a group, index lists are ordered by size and read only where a set can reach the
  limit.  What a set shares with the others follows from the counts of a similar set, by
  the lists of the n-grams in which the two differ.
* Each set first meets those with which it shares most lists.  Groups that this leaves in
  one component, or that have met as a whole, are skipped.

Null and empty texts have no n-grams and link with nothing.  A text of fewer words has
one n-gram, all its words.  Rows with a null id are left out of the ids of components.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.tables import read, text_or_empty

WORDS = 5
#: Linked sets share at least this part of their union, in hundredths.
PERCENT = 75
#: Slots of the table of common n-grams, a power of two.
SLOTS = 1 << 20
#: N-grams that a task counts together, and how often one must occur there to be common.
COUNTED = 1_000_000
OFTEN = 4
#: Bits for each set, in the table of n-grams that several sets have, and the least and most in all.
MARKS = 256
LEAST_BITS = 1 << 26
MOST_BITS = 1 << 28
#: Parts of that table, each filled by one group.
RANGES = 1024
#: Part of a set, in hundredths, by which its prefix is longer than one common n-gram needs.
MORE = 15
#: N-grams of all sets in one block of a group.
BLOCK_GRAMS = 500_000
#: Weight of all sketches in one block of a group.  A sketch weighs as much as its set has n-grams, and a fixed part.
BLOCK_SKETCHES = 8_000_000
SKETCH_WEIGHT = 1_000
#: Sets whose counts are kept for similar ones.
PIVOTS = 8
#: Rows up to which the keys of texts to read again are broadcast; beyond, they are shuffled.
BROADCAST_ROWS = 2_000_000


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams; only A to Z are lower-cased."""
    tokens = text.encode().lower().split()
    if not tokens:
        return np.zeros(0, np.int64)
    hashed = pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)
    size = min(words, len(hashed))
    if len(hashed) < words:
        words = len(hashed)
    mixed = np.full(len(hashed) - words + 1, size, np.uint64)
    for k in range(words):
        mixed = (mixed ^ hashed[k : len(hashed) - words + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def _fingerprint(hashes: np.ndarray) -> int:
    return int(pd.util.hash_array(np.array([hashes.tobytes()], dtype=object), categorize=False).view(np.int64)[0])


def sketch(hashes: np.ndarray) -> bytes:
    """One bit for each slot of n-grams: whether the set has an odd number of them there.

    Two sketches of one width differ in no more bits than the sets differ in n-grams.  The width
    is a power of two, at least twice the size; half of it is the XOR of both halves.
    """
    width = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    odd = np.bincount(hashes & (width - 1), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _summary(text: Column) -> Column:
    """Fingerprint, size and sketch of each text's set."""

    @F.pandas_udf("struct<set:long,n:int,sketch:binary>")
    def summary(texts: pd.Series) -> pd.DataFrame:
        found = [shingles(text) for text in texts]
        return pd.DataFrame({
            "set": [_fingerprint(hashes) for hashes in found], "n": [len(hashes) for hashes in found],
            "sketch": [sketch(hashes) for hashes in found],
        })

    return summary(text)


def _whole(text: Column) -> Column:
    """All hashes of each text's set."""

    @F.pandas_udf("array<long>")
    def whole(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text) for text in texts], dtype=object)

    return whole(text)


def common_grams(texts: DataFrame) -> np.ndarray:
    """How common the n-grams of each slot are, on a scale of powers of two.

    Only n-grams that are frequent within one task's share of the texts are counted.
    """

    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, times = np.unique(np.concatenate(held), return_counts=True)
        often = times >= OFTEN
        return pa.RecordBatch.from_arrays([pa.array(grams[often] & (SLOTS - 1)), pa.array(times[often])], names=["slot", "times"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(shingles(text.as_py()))
                size += len(held[-1])
                if size >= COUNTED:
                    yield counts(held)
                    held, size = [], 0
        if held:
            yield counts(held)

    found = texts.select("text").mapInArrow(find, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times"))
    rows = found.toArrow()
    levels = np.zeros(SLOTS, np.int8)
    levels[rows["slot"].to_numpy()] = np.log2(rows["times"].to_numpy()).astype(np.int8)
    return levels


def prefix(hashes: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The first n-grams of a set, how many of them any linked set reaches with one, and how many both have there.

    Linked sets share at least ``needed`` n-grams.  The k-th of these, in the order of all sets, has
    ``needed - k`` after it in either set.  The smaller of two linked sets has at least ``needed`` n-grams.
    """
    needed = -(-len(hashes) * PERCENT // 100)
    reach = len(hashes) - needed + 1
    order = np.argsort(levels[hashes & (SLOTS - 1)], kind="stable")
    return hashes[order[: reach + len(hashes) * MORE // 100]], reach, 1 + needed * MORE // 100


def _several(texts: DataFrame, levels, bits: int) -> np.ndarray:
    """A table of bits with those of all n-grams set that the prefixes of several sets have.

    Tasks send four bytes of each n-gram, sorted into ``RANGES`` parts of the table.  N-grams with
    equal bytes, and those of copies in other tasks, are also marked; none of several sets is missed.
    """
    width = bits // RANGES

    def sort(held: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.sort(np.concatenate(held).astype(np.uint32))
        # Two of each are enough to tell that there are several.
        slots = slots[np.append([True, True], slots[2:] != slots[:-2])[: len(slots)]]
        part = (slots // width % RANGES).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=RANGES)).tolist()
        data, starts = slots[order], [0, *ends]
        found = [(k, data[a:b].tobytes()) for k, (a, b) in enumerate(zip(starts, ends, strict=False)) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([x for _, x in found], pa.binary())], names=["part", "slots"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, names = [], 0, set()
        for batch in batches:
            for text in batch.column(0):
                hashes = shingles(text.as_py())
                name = _fingerprint(hashes)
                if not len(hashes) or name in names:
                    continue
                names.add(name)
                held.append(prefix(hashes, levels.value)[0])
                size += len(held[-1])
                if size >= COUNTED:
                    yield sort(held)
                    held, size, names = [], 0, set()
        if held:
            yield sort(held)

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        slots = np.sort(np.frombuffer(b"".join(rows["slots"]), np.uint32))
        marks = np.zeros(width, bool)
        marks[slots[1:][slots[1:] == slots[:-1]] % width] = True
        return pd.DataFrame({"part": rows["part"].iloc[:1], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    found = texts.select("text").mapInArrow(send, "part int, slots binary").groupBy("part").applyInPandas(mark, "part int, marks binary").toArrow()
    table = np.zeros((RANGES, width // 64), np.int64)
    for part, marks in zip(found["part"].to_pylist(), found["marks"], strict=True):
        table[part] = np.frombuffer(marks.as_buffer(), np.int64)
    return table.reshape(-1)


def _postings(texts: DataFrame, levels, several) -> DataFrame:
    """``gram, set`` for the n-grams in the prefixes of all sets that ``several``, a table of bits, marks.

    Sets with too few of these to be linked at all are left out.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, sets = [np.zeros(0, np.int64)], {}
            for text in batch.column(0):
                hashes = shingles(text.as_py())
                name = _fingerprint(hashes)
                if not len(hashes) or name in sets:
                    continue
                first, reach, least = prefix(hashes, levels.value)
                slot = first & (len(several.value) * 64 - 1)
                marked = several.value[slot >> 6] >> (slot & 63) & 1 == 1
                grams.append(first[:reach][marked[:reach]] if marked.sum() >= least else first[:0])
                sets[name] = len(grams[-1])
            named = np.repeat(np.array(list(sets), np.int64), np.array(list(sets.values()), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams)), pa.array(named)], names=["gram", "set"])

    return texts.select("text").mapInArrow(post, "gram long, set long")


def _enough(shared, total):
    """Whether sets with so many members in all share enough of their union."""
    return shared * (100 + PERCENT) >= total * PERCENT


def may_link(sketches: list[bytes], sizes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Whether each set may link with one of another root, by their sketches; no set that does is missed."""
    order = np.argsort(sizes, kind="stable")
    sizes, roots = sizes[order].astype(np.int64), roots[order]
    widths = np.array([len(sketches[i]) for i in order])
    limits = np.searchsorted(sizes, sizes * 100 // PERCENT, "right")
    found = np.zeros(len(order), bool)
    for width in np.unique(widths).tolist():
        # Sets that are a third larger at most have sketches of the same or twice the width.
        start, own, end = np.searchsorted(widths, [width, width + 1, 2 * width + 1]).tolist()
        bits = np.frombuffer(b"".join(sketches[i] for i in order[start:own]), np.uint64).reshape(own - start, -1)
        wider = np.frombuffer(b"".join(sketches[i] for i in order[own:end]), np.uint64).reshape(end - own, 2, -1) if end > own else bits[:0, None]
        bits = np.concatenate([bits, np.bitwise_xor.reduce(wider, axis=1)])
        for a in range(start, own):
            low, high = a + 1, int(limits[a])
            others = roots[low:high] != roots[a]
            if not others.any():
                continue
            apart = np.bitwise_count(bits[a - start] ^ bits[low - start : high - start]).sum(axis=1, dtype=np.int64)
            near = others & (apart * (100 + PERCENT) <= (sizes[a] + sizes[low:high]) * (100 - PERCENT))
            found[a] |= near.any()
            found[low:high] |= near
    back = np.empty_like(found)
    back[order] = found
    return back


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between sets, by index, that connect all that are connected; one fewer than there are sets at most."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    m, ends = len(sets), np.cumsum(sizes)
    grams = np.concatenate([sets[i] for i in order])
    _, gram = np.unique(grams, return_inverse=True)
    members = np.split(gram, ends[:-1])
    # The lists of all n-grams one after the other, each ordered by the sizes of its sets.
    places = np.sort(gram * m + np.repeat(np.arange(m), sizes))

    def tally(chosen: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the chosen n-grams each set from ``low`` to ``high`` has; the rest of the lists is skipped."""
        start, end = np.searchsorted(places, chosen * m + low), np.searchsorted(places, chosen * m + high)
        length = end - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(places[at] % m - low, minlength=high - low)

    label, links, pivots = np.arange(m), [], []
    limits = np.searchsorted(sizes, sizes * 100 // PERCENT, "right")
    for a in range(m - 1):
        low, high = a + 1, int(limits[a])
        if (label[low:high] == label[a]).all():
            continue
        # A pivot's counts start after the pivot and end at its own limit.
        near = max(((int(c[a - p - 1]), p, c) for p, c in pivots if a <= p + len(c)), default=None, key=lambda x: x[0])
        if near and sizes[a] + sizes[near[1]] - 2 * near[0] < sizes[a] // 2:
            _, p, known = near
            until = min(p + 1 + len(known), high)
            added = np.setdiff1d(members[a], members[p], assume_unique=True)
            missing = np.setdiff1d(members[p], members[a], assume_unique=True)
            shared = known[low - p - 1 : until - p - 1] + tally(added, low, until) - tally(missing, low, until)
            if until < high:
                shared = np.append(shared, tally(members[a], until, high))
        else:
            shared = tally(members[a], low, high)
            pivots = [*pivots[1 - PIVOTS :], (a, shared)]
        linked = low + np.flatnonzero(_enough(shared, sizes[a] + sizes[low:high]))
        _, first = np.unique(label[linked], return_index=True)
        for b in linked[first].tolist():
            if label[b] != label[a]:
                links.append((int(order[a]), int(order[b])))
                label[label == label[b]] = label[a]
    return links


def _meetings(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """``members`` (``group, class, set`` and more) with ``meeting`` and its ``bucket``.

    Sets of one group and class meet at least once.  Neither a block of a group nor the average bucket weighs more than ``limit``.
    """
    groups = members.groupBy("group", "class").agg(F.count("*").alias("sets"), F.sum(weight).alias("weight")).where("sets > 1")
    groups = groups.select("group", "class", "weight", F.ceil(F.col("weight") / limit).cast("int").alias("blocks")).checkpoint()
    buckets = groups.agg(F.sum(F.col("weight") * F.greatest(F.lit(1), F.col("blocks") - 1))).first()[0]
    buckets = max(1, -(-(buckets or 0) // limit))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    return (
        members.join(groups.drop("weight"), ["group", "class"]).withColumn("own", own).withColumn("other", other)
        .withColumn("meeting", F.xxhash64("group", "class", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("bucket", F.pmod("meeting", F.lit(buckets))).drop("blocks", "own", "other")
    )


def _near(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``group, class, set`` of the ``members`` (``group, set, root``) that may link with one of another root in their group."""
    # A class holds sizes up to four times its smallest; sets near its end also join the next.
    most = F.floor(F.col("n") * 100 / PERCENT)
    classes = F.array_distinct(F.array(*(F.floor(F.log2(size) / 2).cast("int") for size in (F.col("n"), most))))
    sized = members.join(sets.select("set", "n"), "set").withColumn("class", F.explode(classes))
    dealt = _meetings(sized, F.col("n") + SKETCH_WEIGHT, BLOCK_SKETCHES)

    def choose(bucket: pd.DataFrame) -> pd.DataFrame:
        found = [
            rows[may_link(rows["sketch"].tolist(), rows["n"].to_numpy(), rows["root"].to_numpy())] for _, rows in bucket.groupby("meeting")
        ]
        return pd.concat(found)[["group", "class", "set"]]

    chosen = dealt.join(sets.select("set", "sketch"), "set").groupBy("bucket").applyInPandas(choose, "group long, class int, set long")
    return chosen.distinct().checkpoint()


def _compared(members: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between sets of different ``root`` that ``members`` (``group, set, root``) puts into one group."""
    sized = _near(members, sets).join(sets.select("set", "n", "chosen"), "set")
    dealt = _meetings(sized, F.col("n"), BLOCK_GRAMS).select("set", "chosen", "meeting", "bucket").checkpoint()
    # One document stands for each set.
    wanted = dealt.select(F.col("set"), F.col("chosen.doc_id").alias("chosen_id"), F.col("chosen.text_key").alias("chosen_key")).distinct().checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    same = (F.xxhash64("text") == F.col("chosen_key")) & F.col("doc_id").eqNullSafe(F.col("chosen_id"))
    whole = documents.select("doc_id", "text").join(wanted, same).select("set", _whole(text_or_empty()).alias("hashes")).dropDuplicates(["set"])

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, rows in bucket.groupby("meeting"):
            names, hashes = rows["set"].to_numpy(), rows["hashes"].tolist()
            links += [(names[a], names[b]) for a, b in spanning_links(hashes)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.drop("chosen").join(whole, "set").groupBy("bucket").applyInPandas(compare, "a long, b long").checkpoint()


def _links(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all sets that are connected."""
    context = documents.sparkSession.sparkContext
    texts = documents.select(text_or_empty().alias("text"))
    levels = context.broadcast(common_grams(texts))
    bits = min(max(MARKS * sets.count(), LEAST_BITS), MOST_BITS)
    several = context.broadcast(_several(texts, levels, 1 << (bits - 1).bit_length()))
    postings = _postings(texts, levels, several).checkpoint()
    lists = postings.groupBy("gram").agg(F.min("set").alias("group"), F.max("set").alias("last")).where("group < last").select("gram", "group")
    met = postings.join(lists, "gram").groupBy("set", "group").agg(F.count("*").alias("lists")).checkpoint()

    main = met.groupBy("set").agg(F.max_by("group", F.struct("lists", "group")).alias("main")).checkpoint()
    first = _compared(main.select(F.col("main").alias("group"), "set", F.col("set").alias("root")), documents, sets)
    roots = components(first).withColumnRenamed("node", "set")
    placed = met.join(main, "set").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    open_groups = placed.groupBy("group").agg(
        F.min("main").alias("main"), F.max("main").alias("last_main"), F.min("root").alias("root"), F.max("root").alias("last_root")
    ).where("main < last_main and root < last_root").select("group")
    return first.union(_compared(placed.join(open_groups, "group").select("group", "set", "root"), documents, sets))


def _placed(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    A component keeps the text with its smallest id, whatever other texts that id has.
    """
    keyed = (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), _summary(text_or_empty()).alias("s"))
        .select("doc_id", "text_key", "s.*").checkpoint()
    )
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    sets = (
        keyed.where("n > 0").groupBy("set")
        .agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.min(row).alias("first"), F.min(F.struct("doc_id", "text_key")).alias("chosen")).checkpoint()
    )
    roots = components(_links(documents, sets)).withColumnRenamed("node", "set")
    roots = sets.select("set", "first").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = roots.groupBy("root").agg(F.min("first").alias("first"))
    named = roots.select("set", "root").join(smallest, "root").select("set", "first")
    return keyed.join(named, "set", "left").select(
        "doc_id", "text_key", F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"), F.coalesce(row == F.col("first"), F.lit(True)).alias("kept"),
    )


def link_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``."""
    return _placed(documents).select("doc_id", "n_shingles", "component_id")


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of their component, with all their columns.

    Repeated rows of one id and text become one; rows without an id stay.  Where an id has
    several texts, each is judged by its own component.
    """
    found = _placed(documents).where("doc_id is not null").select(
        F.col("doc_id").alias("judged_id__"), F.col("text_key").alias("judged_text__"), "kept"
    ).checkpoint()
    others = found.where("not kept").select("judged_id__", "judged_text__").distinct()
    repeated = found.where("kept").groupBy("judged_id__", "judged_text__").count().where("count > 1").select("judged_id__", "judged_text__")
    if others.count() <= BROADCAST_ROWS and repeated.count() <= BROADCAST_ROWS:
        others, repeated = F.broadcast(others), F.broadcast(repeated)
    same = (F.col("doc_id") == F.col("judged_id__")) & (F.xxhash64("text") == F.col("judged_text__"))
    left = documents.join(others, same, "left_anti").select(documents.columns)
    again = left.join(repeated, same, "left_semi").select(documents.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, same, "left_anti").select(documents.columns).unionByName(again)


def join_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return link_texts(read(spark, data_dir, "documents"))
