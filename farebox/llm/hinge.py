"""Linear hinge-loss models for small training sets, and the labelled rows to fit them on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted on; more of them add nothing it could learn.
SAMPLE_ROWS = 12_000


def remainder(doc_id: Column, parts: int) -> Column:
    """The part, from 0, that a document falls in by the CRC-32 of its id; null ids are -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(-1))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` usable labelled documents, picked by hashed id.

    The picked labels are bounded by ``rows``, so they are broadcast to the documents.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & usable)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(picked), "doc_id"
    ).select("text", "label")


def fit_hinge(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float = 1.0, passes: int = 30
) -> np.ndarray:
    """Weights, the last one the bias, by dual coordinate descent on the L1 hinge loss.

    ``rows`` holds indices and values of each example; ``signs`` are -1 or 1.  Each class
    gets the same total cost.
    """
    weights = np.zeros(size + 1)
    alpha = np.zeros(len(rows))
    share = {sign: len(signs) / (2 * max(1, int((signs == sign).sum()))) for sign in (-1, 1)}
    norms = [float(values @ values) + 1 for _, values in rows]
    random = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(len(rows)):
            at, values = rows[i]
            sign = signs[i]
            gradient = sign * (weights[at] @ values + weights[-1]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost * share[sign])
            step = new - alpha[i]
            if step:
                alpha[i] = new
                weights[at] += step * sign * values
                weights[-1] += step * sign
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's scaling, by Newton steps)."""
    n_pos, n_neg = int(positive.sum()), int((~positive).sum())
    target = np.where(positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * found)
        found += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def probability(margin, slope: float, offset: float):
    return 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
