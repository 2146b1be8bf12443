"""Text quality by Naive Bayes support vectors (Wang and Manning, 2012).

Every word is reduced to its form: the kinds of its first and last character and
whether it repeats the word before it, or follows that word for a second time.  The
n-grams of these forms, present or absent, are scaled by the log ratio of their
shares in both classes; a linear hinge-loss model on top is fitted by dual
coordinate descent.  Forms say how a text is written, not what about, so the model
holds for languages and topics without labels.

Null and empty texts have no n-grams and get the score of the model's bias.  If the
labels hold fewer than two classes, every score is the share of the one there is, or
0.5 without labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.hinge import fit_hinge, fit_sigmoid, labelled_sample, probability, remainder
from farebox.llm.tables import read, text_or_empty

#: Score from which a document counts as good.
GOOD = 0.7
#: Documents of the sample that an n-gram must occur in.
MIN_DOCUMENTS = 5
#: Share of the sample kept to turn margins into probabilities.
CALIBRATION_SHARE = 0.25


def _kind(char: str) -> str:
    if char.isalpha():
        return "A" if char.isupper() else "a"
    return "0" if char.isdigit() else char


def form_ngrams(text: str) -> list[int]:
    """CRC-32 values of the distinct one- to three-grams of word forms."""
    forms, seen, previous = [], set(), ""
    kinds: dict[str, str] = {}
    for word in text.split():
        ends = word[0] + word[-1]
        form = kinds.get(ends)
        if form is None:
            form = kinds[ends] = _kind(word[0]) + _kind(word[-1])
        if word == previous:
            form += "="
        elif (pair := (previous, word)) in seen:
            form += "~"
        else:
            seen.add(pair)
        forms.append(form)
        previous = word
    grams = {*forms, *zip(forms, forms[1:], strict=False), *zip(forms, forms[1:], forms[2:], strict=False)}
    return [crc32((gram if isinstance(gram, str) else " ".join(gram)).encode()) for gram in grams]


@dataclass(frozen=True)
class QualityModel:
    """N-gram weights with bias, slope and offset of the probability."""

    weights: dict[int, float]
    bias: float
    slope: float
    offset: float

    def margin(self, grams: list[int]) -> float:
        return self.bias + sum(self.weights.get(gram, 0.0) for gram in grams)

    def score(self, text: str) -> float:
        return float(probability(self.margin(form_ngrams(text)), self.slope, self.offset))


def fit(examples: list[tuple[list[int], int]]) -> QualityModel:
    """Fits n-grams and labels (1 is good)."""
    good = np.array([label == 1 for _, label in examples], bool)
    if good.all() or not good.any():
        share = min(max(float(good.mean()), 0.01), 0.99) if len(good) else 0.5
        return QualityModel({}, 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.random.default_rng(1).random(len(good)) < CALIBRATION_SHARE
    train = [example for example, out in zip(examples, held, strict=True) if not out] or examples
    counts = {label: Counter(g for grams, y in train if (y == 1) == label for g in grams) for label in (True, False)}
    names = [g for g, n in (counts[True] + counts[False]).items() if n >= MIN_DOCUMENTS]
    place = {gram: i for i, gram in enumerate(names)}
    shares = {label: np.array([counts[label][g] + 1.0 for g in names]) for label in (True, False)}
    ratio = np.log(shares[True] / shares[True].sum()) - np.log(shares[False] / shares[False].sum())
    rows = []
    for grams, _ in train:
        at = np.array([place[g] for g in grams if g in place], int)
        rows.append((at, ratio[at]))
    signs = np.array([1 if label == 1 else -1 for _, label in train])
    weights = fit_hinge(rows, signs, len(names), cost=0.1)
    model = QualityModel(dict(zip(names, (weights[:-1] * ratio).tolist(), strict=True)), float(weights[-1]), 1.0, 0.0)
    checked = [(model.margin(grams), label == 1) for (grams, label), out in zip(examples, held, strict=True) if out]
    if len({label for _, label in checked}) < 2:
        return model
    margins, labels = (np.array(x) for x in zip(*checked, strict=True))
    return QualityModel(model.weights, model.bias, *fit_sigmoid(margins, labels))


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """A model of ``labels.quality``, fitted on a bounded sample of the usable labelled rows."""

    @F.pandas_udf("array<long>")
    def grams(texts: pd.Series) -> pd.Series:
        return texts.map(form_ngrams)

    sample = labelled_sample(documents, labels, "quality", F.lit(True) if usable is None else usable)
    # Sorted here, since a sort in Spark would cut every text twice.
    return fit(sorted((row[0], row[1]) for row in sample.select(grams("text"), "label").collect()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(text_or_empty(text))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score ``GOOD`` or more, with all their columns."""
    return documents.where(quality_score(F.col("text"), fit_quality(documents, labels)) >= GOOD)


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw a quarter of the labels."""
    documents = read(spark, data_dir, "documents")
    part = remainder(F.col("doc_id"), 4)
    model = fit_quality(documents, read(spark, data_dir, "labels"), part != 2)
    return documents.select(
        "doc_id", (part == 2).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
