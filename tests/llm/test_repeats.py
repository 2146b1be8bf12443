"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from farebox.llm import repeats


def plain(texts, window):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for text in words:
        gone = set()
        for i in range(len(text) - window + 1):
            if count[tuple(text[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(text), len(gone), b" ".join(w for i, w in enumerate(text) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("window", "common"), [(5, 1000), (12, 1000), (12, 3)])
def test_equals_plain_count(spark, monkeypatch, window, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    pick = random.Random(window)

    def some(n, kinds=1000):
        return [f"w{pick.randrange(kinds)}" for _ in range(n)]

    passage = some(3 * window)
    texts = [None, "", " \n\t", "a", " ".join(some(window - 1)), "a b c " * window, "x " * 5 * window]
    texts += ["la di da " * window, " ".join(passage[: window - 1] + some(9)), " ".join(passage[:window] + some(9))]
    texts += ["\n".join(some(pick.randrange(40)) + passage + some(pick.randrange(40))) for _ in range(15)]
    texts += [" ".join(some(60, 3)) for _ in range(10)] + [" ".join(some(400)) for _ in range(10)]
    texts += [texts[-1]] * 3 + [texts[-2] + " ", texts[-3][2:], " ".join(some(50) + texts[-4].split()[50:])]
    rows = [(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)] + [(20, texts[20], 1, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int, copied string")
    got = repeats.without_repeats(documents, window).collect()
    want = plain([r[1] for r in rows], window)
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((r[0], *w)) for r, w in zip(rows, want, strict=True))


def test_empty_table_has_no_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
