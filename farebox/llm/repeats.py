"""Removes passages that occur more than once in a corpus, word for word.

A window is a run of ``window`` words.  Every word that a repeated window covers goes,
first occurrences included.  Windows are dealt out by their minimiser, the run of
``GRAM`` words in them with the smallest hash: consecutive windows mostly share one, so
they travel together as one packed string of words, and equal windows always meet in the
same bucket, where sorting counts them.

Only windows whose minimiser occurs twice can be repeated, so the others stay at home.  A
table of bits of fixed size tells them apart; a crowded table lets more windows travel but
never loses one.  A minimiser of a very common passage would fill one bucket; its windows are
dealt out one by one instead, and those of one text passage to many groups.

Words are separated by spaces, tabs and line breaks and compared as they are.  Null texts have
no words; texts shorter than a window keep all of theirs.  Rows with equal ids are told apart
by their text.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.tables import read, text_or_empty

#: Words of the run that decides a window's bucket.
GRAM = 8
#: Occurrences of a minimiser up to which its windows share a bucket.
COMMON = 1_000
#: Groups that the rows of one common window are dealt to.
DEALS = 256
#: Bits of each table of minimisers, a power of two.
TABLE_BITS = 1 << 26
#: Bytes of text that a task looks at together.
SLICE_BYTES = 4 << 20
#: Hashes of a row's id and text that name it while its windows travel.
KEY = ["id_hash", "text_hash"]


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``SLICE_BYTES``; a longer text has its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly, by the finaliser of SplitMix64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    return hashes[coded.indices.to_numpy()]


def super_kmers(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Runs of windows that have their minimiser in the same place.

    ``text`` is the index of a text, ``first`` the first window's start in it, ``windows`` their
    number and ``minimiser`` the hash.  Ties go to the leftmost place, so that the place
    depends on the window alone.
    """
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    gram = min(GRAM, window)
    hashes = word_hashes([word for text in words for word in text])
    if len(hashes) < window:
        return {name: np.zeros(0, np.int64) for name in ("text", "first", "windows", "minimiser")}
    grams = hashes
    for _ in range(gram - 1):
        hashes = hashes[1:]
        grams = mixed(grams[:-1] * np.uint64(3) + hashes)
    # The smallest of 1, 2, 4, ... neighbours, then of as many as a window has.
    least, place, span, wanted = grams, np.arange(len(grams)), 1, window - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.where(right, least[step:], least[:-step])
        span += step
    of = np.repeat(np.arange(len(texts)), sizes)
    inside = of[: len(place)] == of[window - 1 :]
    new = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(of[: len(place)], prepend=-1) | np.diff(inside, prepend=False))
    ends = np.append(new[1:], len(place))
    new, ends = new[inside[new]], ends[inside[new]]
    starts = np.cumsum(sizes) - sizes
    return {
        "text": of[new],
        "first": new - starts[of[new]],
        "windows": ends - new,
        "minimiser": least[new].view(np.int64),
    }


def met_minimisers(texts: DataFrame, window: int) -> np.ndarray:
    """Two tables of ``TABLE_BITS`` bits: minimisers that occur twice, and those that are common."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("text").cast(pa.binary()).to_pylist()
            for first, end in slices(rows):
                found = super_kmers(rows[first:end], window)
                yield pa.RecordBatch.from_arrays([pa.array(found["minimiser"])], names=["minimiser"])

    times = texts.select("text").mapInArrow(find, "minimiser long").groupBy("minimiser").agg(F.count("*").alias("times"))
    slot = F.col("minimiser").bitwiseAND(TABLE_BITS - 1)
    bit = F.expr("shiftleft(1L, int(minimiser & 63))")
    # At most one row for each 64 bits comes to the driver.
    numbers = times.where("times > 1").groupBy(F.shiftright(slot, 6).alias("number")).agg(
        F.bit_or(bit).alias("twice"), F.bit_or(F.when(F.col("times") > COMMON, bit).otherwise(0)).alias("common")
    )
    tables = np.zeros((2, TABLE_BITS // 64), np.int64)
    rows = numbers.toArrow()
    tables[0, rows["number"].to_numpy()] = rows["twice"].to_numpy()
    tables[1, rows["number"].to_numpy()] = rows["common"].to_numpy()
    return tables


def packed(texts: DataFrame, met: Broadcast, common: bool, window: int) -> DataFrame:
    """Each super-k-mer that may hold repeated windows, with its words as one string.

    ``common`` chooses those with a common minimiser, or the others.
    """
    columns = dict.fromkeys([*KEY, "first", "windows", "minimiser"], "long") | {"packed": "string"}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("text").cast(pa.binary()).to_pylist()
            for start, end in slices(rows):
                found = super_kmers(rows[start:end], window)
                slot = found["minimiser"] & (TABLE_BITS - 1)
                twice, often = met.value[:, slot >> 6] >> (slot & 63) & 1 == 1
                text, first, windows, minimiser = (v[twice & (often == common)] for v in found.values())
                strings, last = [], -1
                for of, at, size in zip(text.tolist(), first.tolist(), windows.tolist(), strict=True):
                    if of != last:
                        words, last = rows[start + of].split(), of
                    strings.append(b" ".join(words[at : at + size + window - 1]))
                own = [batch.column(name).take(pa.array(text + start)) for name in KEY]
                numbers = [pa.array(v.astype(np.int64)) for v in (first, windows, minimiser)]
                words = pa.array(strings, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*own, *numbers, words], names=list(columns))

    return texts.select(*KEY, "text").mapInArrow(pack, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def unpacked(strings: DataFrame, window: int) -> DataFrame:
    """The windows in packed strings, each as two hashes beside its minimiser."""
    content = F.slice("words", F.col("offset") + 1, window)
    return (
        strings.withColumn("words", F.split("packed", " "))
        .select("*", F.explode(F.expr("sequence(0, int(windows) - 1)")).alias("offset"))
        .select(
            *KEY,
            "minimiser",
            (F.col("first") + F.col("offset")).cast("int").alias("start"),
            F.xxhash64(content).alias("h1"),
            F.xxhash64(F.lit(1), content).alias("h2"),
        )
    )


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``starts`` of the repeated windows beside the ``KEY`` of each text that has some."""
    met = texts.sparkSession.sparkContext.broadcast(met_minimisers(texts, window))
    content = ["minimiser", "h1", "h2"]

    rare = unpacked(packed(texts, met, False, window).repartition("minimiser"), window)
    rare = rare.withColumn("times", F.count("*").over(Window.partitionBy(*content))).where("times > 1")
    # The rows of a very common window are dealt to DEALS groups.  Then the first of each group meet.
    common = unpacked(packed(texts, met, True, window), window)
    common = common.withColumn("deal", F.pmod(F.xxhash64(*KEY, "start"), F.lit(DEALS)))
    group = Window.partitionBy(*content, "deal")
    common = common.withColumn("place", F.row_number().over(group.orderBy(*KEY, "start")))
    common = common.withColumn("times", F.count("*").over(group))
    common = common.withColumn("deal", F.when(F.col("place") == 1, -1).otherwise(F.col("deal")))
    common = common.withColumn("times", F.sum("times").over(group)).where("times > 1")

    found = rare.select(*KEY, "start").union(common.select(*KEY, "start"))
    return found.groupBy(*KEY).agg(F.collect_set("start").alias("starts"))


def without_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without its repeated passages.

    ``kept`` joins the words that stay by single spaces.
    """

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, at in zip(texts, starts, strict=True):
            words = text.encode().split()
            n = len(words)
            if at is not None:
                change = np.zeros(n + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, np.asarray(at) + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = texts.select("*", F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash"))
    # A window has at least one byte for each word and each gap.
    found = repeated_windows(texts.where(F.octet_length("text") >= 2 * window - 1), window)
    return texts.join(found, KEY, "left").select("doc_id", cut("text", "starts").alias("cut")).select("doc_id", "cut.*")


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document, and a digest of what is kept."""
    return without_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
