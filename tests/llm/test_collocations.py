"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from farebox.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, a int, length int"


def plain(rows, least, most):
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                count.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {}
    common = {g: a for g, a in count.items() if len(g[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, words), a in common.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    inside[lang, words[i:j]] = max(inside[lang, words[i:j]], a)
    for (lang, words), a in common.items():
        if inside[lang, words] < a:
            n = total[lang]
            cuts = ((count[lang, words[:k]], count[lang, words[k:]], k) for k in range(1, len(words)))
            value, _, left, right = min((1000 * a * n // (x * y), k, x, y) for x, y, k in cuts)
            found.setdefault(lang, []).append((-value, -a, " ".join(words).encode(), left, right, n))
    return sorted(
        (lang, i + 1, p.decode(), -a, x, y, n, -v)
        for lang, all_found in found.items()
        for i, (v, a, p, x, y, n) in enumerate(sorted(all_found)[:most])
    )


def test_equals_plain_count(spark):
    pick = random.Random(3)
    kinds = ["The", "the", "of", "É", "é", " x", "new", "york", "City", "san", "Francisco", "中文", "a-b", '"q"']
    texts = [None, "", " . ,\n\t", "lone", "a " * 70 + "b", "la Di la di " * 20]
    for _ in range(120):
        words = []
        for _ in range(pick.randrange(1, 60)):
            words += ["New", "York", "city", "hall"] if pick.random() < 0.1 else [pick.choice(kinds)]
            words[-1] += pick.choice([""] * 9 + [".", "\n", "\t"])
        texts.append(" ".join(words))
    texts += texts[-5:] * 4
    rows = [(i, t, pick.choice(["en", "de", None]), "x", 1, 2) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA)
    for least, most in ((5, 10_000), (12, 7)):
        got = sorted(map(tuple, collocations.collocations(documents, least, most).collect()))
        assert got == plain(rows, least, most)


def test_scores_of_large_counts_are_exact(spark):
    counts = [(9 * 10**14, 9 * 10**18 + 7, 9 * 10**17 + 1, 9 * 10**17 + 3), (100, 10**15 + 1, 101, 997), (3, 9, 27, 1000)]
    rows = spark.createDataFrame(counts, "a long, n long, l long, r long").select(collocations.score("a", "n", "l", "r"))
    assert [r[0] for r in rows.collect()] == [1000 * a * n // (left * right) for a, n, left, right in counts]


def test_empty_table_has_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
