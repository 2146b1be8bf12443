"""The Merkle manifest against a plain tree built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from farebox.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int"


def h(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """Root and, for each node, its siblings from bottom to top."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            first = p - p % 3
            siblings[i] += [nodes[k] for k in range(first, min(first + 3, len(nodes))) if k != p]
            place[i] = p // 3
        nodes = [h("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], siblings


def plain_manifest(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0], plain_leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r) for r in sources[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    out = []
    for name, upper in zip(names, above, strict=True):
        subroot, below = trees[name]
        for row, lower in zip(sources[name], below, strict=True):
            out.append((row[0], plain_leaf(row), subroot, root, h("".join(lower + upper))))
    return sorted(out)


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_equals_plain_tree(spark, levels):
    rows = [(i, "large", "en", 4, f"a\n{i}", "x", 1) for i in range(58)]
    rows += [(100, "one", None, None, None, "x", 1), (101, None, "de", 0, "", "x", 1), (102, None, "de", 0, "é\n", "x", 1)]
    rows += [(200 + i, "", "en", 1, "b", "x", 1) for i in range(9)] + [(200, "", "en", 1, "b", "x", 1)] * 2
    rows += [(300 + i, f"source {i}", "en", 1, "c", "x", 1) for i in range(11)]
    documents = spark.createDataFrame(rows, COLUMNS)
    claimed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.prove(documents, claimed, levels).collect()
    found = sorted((r.doc_id, r.leaf, r.subroot, r.root, h("".join(r.witness))) for r in got)
    assert found == plain_manifest(rows)
    changed = {r[0] for r in rows if r[0] % 2 == 0 and "\n" in (r[4] or "")}
    assert changed and {r.doc_id for r in got if r.folded_root != r.root} == changed


def test_empty_table_has_no_rows(spark):
    assert manifest.prove(spark.createDataFrame([], COLUMNS), F.col("text")).count() == 0
