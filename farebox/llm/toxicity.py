"""Toxicity by a subsequence string kernel with Nystroem landmarks.

Two strings are alike as far as they share letter triples in order, gaps allowed, so
an insult stays close to itself with letters inserted, doubled or set apart, and
inside a longer word.  The landmarks are parts of words that mark toxic training texts.
A text is described by how near its nearest string comes to each landmark, by how many
strings come very near, and by its length: a word form that turns up now and then in
clean texts is toxic where it crowds.  The kernel between the landmarks whitens these
values, and a linear hinge-loss model separates them.

Null and empty texts hold no strings and get the score of the model's bias.  If
the labels hold fewer than two classes, every score is the share of the one there is,
or 0.5 without labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bpe import batches
from farebox.llm.hinge import fit_hinge, fit_sigmoid, labelled_sample, probability, remainder
from farebox.llm.tables import read, text_or_empty

#: Score from which a document counts as toxic.
TOXIC = 0.5
#: Most landmarks, word parts looked through for them, and letters of a part.
LANDMARKS = 96
CANDIDATES = 2_000
PART_LETTERS = range(4, 9)
#: Weight of a letter triple for every letter it spans beyond three, and the widest span.
DECAY = 0.6
SPAN = 5
#: Kernel values up to this are what unrelated words have in common.
UNRELATED = 0.5
#: Power of the kernel under which only strings very near to a landmark count.
SHARP = 8
#: Stands before the first letter of a word, so landmarks can tell how words start.
START = "^"
#: Hashed letter triples.
BUCKETS = 1 << 15
#: Letters of a string that are compared; longer ones are compared in overlapping parts.
LETTERS = 24
#: Strings remembered by a Python worker; the memory is emptied when it is full.
REMEMBERED = 600_000

SEPARATORS = re.compile(r"[\W\d_]+")
SPACED_OUT = re.compile(r"(?<!\S)(?:\w\W{1,3}){2,}\w(?!\w)")
STEPS = [(a, b) for a in range(1, SPAN - 1) for b in range(1, SPAN - a)]


def strings(text: str) -> set[str]:
    """The words of a text after ``START``, in lower case without other characters; letters set apart are joined."""
    text = text.lower()
    found = {START + SEPARATORS.sub("", word) for word in set(text.split())}
    found.update(START + SEPARATORS.sub("", m[0]) for m in SPACED_OUT.finditer(text))
    parts = {w[i : i + LETTERS] for w in found if len(w) > LETTERS for i in range(0, len(w) - 8, LETTERS // 2)}
    return {w for w in found if 3 < len(w) <= LETTERS} | {w for w in parts if len(w) >= 3}


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of each word and their weights, 0 where a word has ended."""
    longest = max(map(len, words))
    letters = np.array(words, dtype=f"U{longest}").view(np.uint32).reshape(len(words), longest)
    letters = letters.astype(np.uint64)
    hashes, weights = [], []
    for a, b in STEPS:
        end = longest - a - b
        if end > 0:
            x, y, z = letters[:, :end], letters[:, a : a + end], letters[:, a + b :]
            mixed = (x * np.uint64(0x9E3779B97F4A7C15) + y) * np.uint64(0xC2B2AE3D27D4EB4F) + z
            hashes.append((mixed * np.uint64(0x165667B19E3779F9) >> np.uint64(49)).astype(np.int32))
            weights.append(np.where(z > 0, np.float32(DECAY ** (a + b - 2)), np.float32(0)))
    return np.concatenate(hashes, axis=1), np.concatenate(weights, axis=1)


def landmark_table(landmarks: list[str]) -> np.ndarray:
    """Triples of the landmarks: a row for each bucket and a column for each landmark.

    Columns are scaled so that a landmark has the kernel value 1 with itself.
    """
    table = np.zeros((BUCKETS, len(landmarks)), np.float32)
    hashes, weights = triples(landmarks)
    for column in range(len(landmarks)):
        np.add.at(table[:, column], hashes[column], weights[column])
    return table / (table**2).sum(axis=0)


def kernel(words: list[str], table: np.ndarray) -> np.ndarray:
    """How much of each landmark each word has."""
    near = np.zeros((len(words), table.shape[1]), np.float32)
    hashes, weights = triples(words)
    row, column = np.nonzero(table.any(axis=1)[hashes] & (weights > 0))
    if len(row):
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        shared = table[hashes[row, column]] * weights[row, column, None]
        near[row[starts]] = np.add.reduceat(shared, starts, axis=0)
    return np.minimum(near, 1)


def whitening(landmarks: list[str], power: int = 1) -> np.ndarray:
    """Nystroem's map from kernel values with the landmarks to features."""
    between = kernel(landmarks, landmark_table(landmarks)).astype(float) ** power
    values, vectors = np.linalg.eigh(between)
    return vectors / np.sqrt(np.maximum(values, 0.05))


@dataclass
class ToxicityModel:
    """Landmarks, the weights of a text's description and the bias, slope and offset of the probability."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    table: np.ndarray | None = field(default=None, repr=False)
    near: dict[str, np.ndarray | None] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"table": None, "near": {}}

    def describe(self, texts: pd.Series) -> np.ndarray:
        """For each landmark the nearest string's kernel value beyond what is usual, then how
        many strings are very near (as a logarithm), and last the logarithm of all strings."""
        if self.table is None:
            self.table = landmark_table(self.landmarks)
        size = len(self.landmarks)
        out = np.zeros((len(texts), 2 * size + 1), np.float32)
        near, row = self.near, 0
        for batch in batches(texts):
            if len(near) >= REMEMBERED:
                near.clear()
            cut = [strings(text) for text in batch]
            new = sorted(set().union(*cut) - near.keys(), key=len)
            for at in range(0, len(new), 4096):
                part = new[at : at + 4096]
                values = kernel(part, self.table)
                close = (values > UNRELATED).any(axis=1)
                sharp = iter(values[close] ** SHARP)
                near.update((word, next(sharp) if is_close else None) for word, is_close in zip(part, close, strict=True))
            for words in cut:
                found = [value for value in map(near.__getitem__, words) if value is not None]
                if found:
                    nearest = np.max(found, axis=0) ** (1 / SHARP)
                    out[row, :size] = np.maximum(nearest - UNRELATED, 0) / (1 - UNRELATED)
                    out[row, size:-1] = np.log1p(np.sum(found, axis=0))
                out[row, -1] = np.log1p(len(words)) / 5
                row += 1
        return out

    def score(self, texts: pd.Series) -> np.ndarray:
        if not self.landmarks:
            return np.full(len(texts), probability(self.bias, self.slope, self.offset))
        return probability(self.describe(texts) @ self.weights + self.bias, self.slope, self.offset)


def pick_landmarks(parts: list[str], most: int = LANDMARKS) -> list[str]:
    """The first parts that neither hold nor fill one already picked."""
    if not parts:
        return []
    # A hundred at a time: the table of all parts would fill the driver's memory.
    alike = np.concatenate([kernel(parts, landmark_table(parts[at : at + 100])) for at in range(0, len(parts), 100)], axis=1)
    picked: list[int] = []
    for i in range(len(parts)):
        if len(picked) < most and not any(max(alike[i, k], alike[k, i]) > 0.8 for k in picked):
            picked.append(i)
    return [parts[i] for i in picked]


def _parts(word: Column, letters: int) -> Column:
    """All stretches of so many letters of a word."""
    starts = F.sequence(F.lit(1), F.length(word) - letters + 1)
    found = F.transform(starts, lambda start: F.substring(word, start, F.lit(letters)))
    return F.when(F.length(word) >= letters, found).otherwise(F.array().cast("array<string>"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """A model of ``labels.toxic``, fitted on a bounded sample of the usable labelled rows."""
    sample = labelled_sample(documents, labels, "toxic", F.lit(True) if usable is None else usable).checkpoint()
    totals = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        share = 0.99 if toxic else 0.01 if clean else 0.5
        return ToxicityModel([], np.zeros(0), offset=float(np.log(share / (1 - share))))

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(strings(text)))

    is_toxic = (F.col("label") == 1).cast("int")
    seen = (
        sample.select(F.explode(words("text")).alias("word"), is_toxic.alias("toxic"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
        .where(F.col("all") >= 3)
    )
    parts = F.flatten(F.array(*(_parts(F.col("word"), letters) for letters in PART_LETTERS)))
    marking = (
        seen.select(F.explode(F.array_distinct(parts)).alias("part"), "toxic", "all")
        .groupBy("part")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .where(F.col("toxic") >= 3)
        .withColumn("odds", F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("all") - F.col("toxic") + 0.5) / clean))
        .where(F.col("odds") > 1.5)
        .orderBy(F.desc(F.col("toxic") * F.col("odds")), F.desc(F.length("part")), "part")
        .limit(CANDIDATES)
    )
    model = ToxicityModel(pick_landmarks([row["part"] for row in marking.collect()]), np.zeros(0))
    if not model.landmarks:
        return ToxicityModel([], np.zeros(0), offset=float(np.log(toxic / clean)))

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in model.describe(texts)], dtype=object)

    # Sorted here, since a sort in Spark would describe every text twice.
    rows = sorted((bytes(row[0]), row[1]) for row in sample.select(described("text"), "label").collect())
    x = np.frombuffer(b"".join(row for row, _ in rows), np.float32).reshape(len(rows), -1)
    y = np.array([label == 1 for _, label in rows])
    size = len(model.landmarks)
    whiten = np.eye(2 * size + 1)
    whiten[:size, :size] = whitening(model.landmarks)
    whiten[size:-1, size:-1] = whitening(model.landmarks, SHARP)
    every = np.arange(len(whiten))
    held = np.random.default_rng(1).random(len(y)) < 0.25
    mapped = x @ whiten
    train = np.flatnonzero(~held)
    weights = fit_hinge([(every, mapped[i]) for i in train], np.where(y[train], 1, -1), len(every))
    model.weights, model.bias = whiten @ weights[:-1], float(weights[-1])
    if len(set(y[held].tolist())) == 2:
        model.slope, model.offset = fit_sigmoid(x[held] @ model.weights + model.bias, y[held])
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")

    return score(text_or_empty(text))


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a fifth of the labels."""
    documents = read(spark, data_dir, "documents")
    part = remainder(F.col("doc_id"), 5)
    model = fit_toxicity(documents, read(spark, data_dir, "labels"), part != 0)
    return documents.select(
        "doc_id", (part == 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
