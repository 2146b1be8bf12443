"""Finds phrases whose words belong together, from counts of the whole corpus.

Texts are cut into overlapping chunks at trigger words, chosen by their hash.  Since the
cuts depend on the words alone, copied passages give the same chunks wherever they stand,
and the corpus shrinks to a dictionary of distinct chunks with their frequencies.  A chunk
also holds the first words after it, so every phrase lies in the one chunk it starts in and is
counted there once, with the chunk's frequency as its weight.

Phrases are counted by length.  A frequent phrase consists of two frequent phrases that are one word
shorter, so each pass skips places where either is rare.  It asks a table of bits of
fixed size; a crowded table lets more places through but never loses one.

A phrase is scored at the cut that explains it best: ``1000 * a * n / (l * r)`` compares its count
``a`` with what its two parts' counts ``l`` and ``r`` among ``n`` words would give by chance.  A phrase that
only ever occurs inside a longer one is left out.

A-Z count as a-z.  Punctuation and line breaks end a phrase; only spaces and tabs separate words.
Null texts are empty, null languages are ``und``.  Tables without frequent phrases give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.tables import read, text_or_empty
from farebox.storage import new_workspace

#: Words of the longest phrase.
LONGEST = 5
#: A word in so many starts a new chunk.
TRIGGER = 16
#: Bits of the table that remembers frequent phrases while the next length is counted.
TABLE_BITS = 1 << 26
#: Bytes of text that a task counts together.
SLICE_BYTES = 8 << 20

#: Letters are folded, ends of a phrase become line breaks, and tabs spaces.
FOLDED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\x0d\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n "
)


def hashed(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return pd.util.hash_array(np.array(words.to_pylist(), dtype=object), categorize=False)


def cut_pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """The chunks of a text, each with the number of words that no later chunk starts with."""
    for piece in text.translate(FOLDED).split(b"\n"):
        words = [word for word in piece.split(b" ") if word]
        first = 0
        for at, word in enumerate(words):
            if at and crc32(word) % TRIGGER == 0:
                yield at - first, b" ".join(words[first : at + LONGEST - 1])
                first = at
        if words:
            yield len(words) - first, b" ".join(words[first:])


def parse(documents: DataFrame) -> DataFrame:
    """The dictionary ``lang, own, chunk, times`` of all chunks; phrases starting in the first ``own`` words count."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            langs, own, found = zip(*rows, strict=True)
            columns = [pa.array(langs, pa.string()), pa.array(own, pa.int32()), pa.array(found, pa.binary()).cast(pa.string())]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "own", "chunk"])

        for batch in batches:
            rows = []
            texts = batch.column("text").cast(pa.binary())
            for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
                rows += [(lang, own, chunk) for own, chunk in cut_pieces(text.as_py())]
                if len(rows) > 50_000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    found = texts.mapInArrow(chunks, "lang string, own int, chunk string")
    return found.groupBy("lang", "own", "chunk").agg(F.count("*").alias("times"))


def place_hashes(langs: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on, and of the language there."""
    places = max(0, len(words) - length + 1)
    value = langs[:places]
    for k in range(length):
        value = (value ^ words[k : k + places]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


class Tokens:
    """Strings of words as numbers: ``code`` and ``hash`` of each word and its language."""

    def __init__(self, langs: pa.Array, strings: pa.Array):
        words = pc.split_pattern(strings, " ")
        self.lengths = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        self.words, self.code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        of = np.repeat(np.arange(len(strings)), self.lengths)
        coded_langs = langs.dictionary_encode()
        self.langs, self.lang = coded_langs.dictionary, coded_langs.indices.to_numpy().astype(np.int64)[of]
        self.lang_hash, self.hash = hashed(self.langs)[self.lang], hashed(self.words)[self.code]
        starts = np.cumsum(self.lengths) - self.lengths
        self.of, self.at = of, np.arange(len(of)) - starts[of]


def bit_table(phrases: DataFrame, length: int) -> np.ndarray:
    """``TABLE_BITS`` bits, set at the hashes of phrases of ``length`` words."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tokens = Tokens(batch.column("lang"), batch.column("phrase"))
                slot = place_hashes(tokens.lang_hash, tokens.hash, length)[::length] % np.uint64(TABLE_BITS)
                yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64))], names=["slot"])

    found = phrases.select("lang", "phrase").mapInArrow(slots, "slot long")
    # At most one row for each 64 bits comes to the driver.
    numbers = found.groupBy(F.expr("slot div 64").alias("number")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    )
    table = np.zeros(TABLE_BITS // 64, np.int64)
    rows = numbers.toArrow()
    table[rows["number"].to_numpy()] = rows["bits"].to_numpy()
    return table


def count_phrases(dictionary: DataFrame, length: int, shorter: np.ndarray | None) -> DataFrame:
    """``lang, phrase, a`` of phrases of ``length`` words, without those that hold a rare shorter one."""
    table = None if shorter is None else dictionary.sparkSession.sparkContext.broadcast(shorter)

    def counted(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        tokens = Tokens(rows["lang"].combine_chunks(), rows["chunk"].combine_chunks())
        of, at, code = tokens.of, tokens.at, tokens.code
        here = (at < rows["own"].to_numpy()[of]) & (at + length <= tokens.lengths[of])
        if table is not None:
            slot = place_hashes(tokens.lang_hash, tokens.hash, length - 1) % np.uint64(TABLE_BITS)
            known = table.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)).astype(np.int64) & 1 == 1
            here = here[: len(known) - 1] & known[:-1] & known[1:]
        start = np.flatnonzero(here)
        # Numbers of distinct phrases grow word by word, so equal numbers mean equal words.
        phrase = tokens.lang[start]
        for k in range(length):
            phrase, _ = pd.factorize(phrase * len(tokens.words) + code[start + k])
        times = rows["times"].to_numpy()[of[start]]
        kinds = phrase.max(initial=-1) + 1
        total, first = np.zeros(kinds, np.int64), np.zeros(kinds, np.int64)
        np.add.at(total, phrase, times)
        first[phrase] = start
        words = [tokens.words.take(pa.array(code[first + k])) for k in range(length)]
        columns = [tokens.langs.take(pa.array(tokens.lang[first])), pc.binary_join_element_wise(*words, " "), pa.array(total)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "a"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += batch.nbytes
            if size > SLICE_BYTES:
                yield counted(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield counted(pa.Table.from_batches(held))

    found = dictionary.select("lang", "own", "chunk", "times").mapInArrow(count, "lang string, phrase string, a long")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def score(a: str, n: str, left: str, right: str) -> Column:
    """``floor(1000 * a * n / (left * right))`` in whole numbers of up to 38 digits."""
    a, n, left, right = (f"cast({name} as decimal(19,0))" for name in (f"1000 * {a}", n, left, right))
    return F.expr(f"({a} * {n}) div ({left} * {right})")


def frequent_phrases(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of all lengths that occur ``least`` times, ``lang, phrase, length, a``, and ``lang, n``."""
    spark = documents.sparkSession
    folder = new_workspace(spark, "phrases")
    parse(documents).write.parquet(f"{folder}/chunks")
    dictionary = spark.read.parquet(f"{folder}/chunks")
    shorter = None
    for length in range(1, LONGEST + 1):
        path = f"{folder}/phrases/length={length}"
        count_phrases(dictionary, length, shorter).where(F.col("a") >= least).write.parquet(path)
        if length < LONGEST:
            shorter = bit_table(spark.read.parquet(path), length)
    words = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return spark.read.parquet(f"{folder}/phrases"), words


def collocations(documents: DataFrame, least: int = 100, most: int = 2_000) -> DataFrame:
    """The ``most`` best phrases of each language among those that occur ``least`` times.

    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    phrases, totals = frequent_phrases(documents, least)
    words = F.split("phrase", " ")
    parts = phrases.select("lang", "phrase", "a")
    cuts = (
        phrases.where("length > 1")
        .select("lang", "phrase", "length", "a", words.alias("words"), F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
        .withColumn("left_part", F.array_join(F.slice("words", 1, F.col("k")), " "))
        .withColumn("right_part", F.array_join(F.slice("words", F.col("k") + 1, F.col("length") - F.col("k")), " "))
        .join(parts.select("lang", F.col("phrase").alias("left_part"), F.col("a").alias("l")), ["lang", "left_part"])
        .join(parts.select("lang", F.col("phrase").alias("right_part"), F.col("a").alias("r")), ["lang", "right_part"])
        .join(totals, "lang")
        .withColumn("score", score("a", "n", "l", "r"))
    )
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Whatever lies in a longer phrase also lies in one that is a single word longer.
    inner = F.array(F.slice(words, 1, F.col("length") - 1), F.slice(words, 2, F.col("length") - 1))
    longer = (
        phrases.where("length > 2")
        .select("lang", "a", F.explode(inner).alias("inner"))
        .groupBy("lang", F.array_join("inner", " ").alias("phrase"))
        .agg(F.max("a").alias("in_longer"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        best.join(longer, ["lang", "phrase"], "left")
        .where("in_longer is null or in_longer < a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", place.cast("long"))
        .where(F.col("rank") <= most)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language among those with at least 100 occurrences."""
    return collocations(read(spark, data_dir, "documents"))
