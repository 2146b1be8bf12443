"""Near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import math
import random

import numpy as np

from farebox.llm import near_vectors, shingle_join
from farebox.llm.components import components


def roots(nodes, links):
    """The smallest node reachable from each."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_texts_equal_brute_force(spark):
    pick = random.Random(1)
    texts = [None, "", " \n", "one two", "ONE two", "É two", "é two"]
    for size in (12, 60, 300):
        base = [f"{pick.random():.6f}" for _ in range(size)]
        quoted = base[: size // 3]
        for _ in range(25):
            copy = [w if pick.random() > 0.02 else "new" for w in base]
            texts += [" ".join(copy), " ".join(quoted + [f"{pick.random():.6f}" for _ in range(size)])]
    texts += texts[-3:]

    def grams(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    expected = roots(range(len(sets)), links)
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r["doc_id"]: r for r in shingle_join.link_texts(documents).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(found[i]["n_shingles"] == len(s) for i, s in enumerate(sets))
    kept = shingle_join.one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_copy_with_own_text_joins_a_large_group(spark):
    base = [f"a{i}" for i in range(304)]
    group = [" ".join(base + [f"b{k}x{i}" for i in range(k)]) for k in range(12)]
    common = shingle_join.shingles(group[0])
    # A third of own text that by chance holds at least half of the 32 smallest hashes.
    for k in range(100_000):
        copy = " ".join(base + [f"c{k}x{i}" for i in range(100)])
        if np.isin(shingle_join.shingles(copy)[:32], common).sum() * 2 <= 32:
            break
    documents = spark.createDataFrame(list(enumerate([*group, copy])), "doc_id long, text string")
    assert {r["component_id"] for r in shingle_join.link_texts(documents).collect()} == {0}


def test_spanning_links_connect_what_brute_force_links():
    pick = np.random.default_rng(3)
    sets = []
    for size in (40, 52, 300):
        base = pick.integers(1 << 40, size=size)
        for _ in range(40):
            own = pick.integers(1 << 40, size=pick.integers(0, size // 3))
            sets.append(np.unique(np.append(base[pick.random(size) > 0.05], own)))
    sets += [sets[0], np.array([7]), np.array([7])]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))
    ]
    found = shingle_join.spanning_links(sets)
    assert len(found) < len(sets)
    assert roots(range(len(sets)), found) == roots(range(len(sets)), links)


def test_sketches_miss_no_link_and_leave_out_sets_far_apart():
    pick = np.random.default_rng(6)
    sets = [np.zeros(0, np.int64)]
    for size in (1, 3, 31, 33, 60, 250, 1000):
        base = pick.integers(1 << 62, size=size)
        sets += [np.unique(np.append(base[pick.random(size) > lost], pick.integers(1 << 62, size=size // 9))) for lost in (0, 0.05, 0.1, 0.2)]
        sets += [np.unique(np.append(base[: size // 2], pick.integers(1 << 62, size=size // 2))) for _ in range(4)]
    sizes = np.array([len(s) for s in sets])
    sketches = [shingle_join.sketch(s) for s in sets]
    shared = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    union = sizes[:, None] + sizes - shared
    linked = (100 * shared >= 75 * union) & (union > 0) & ~np.eye(len(sets), dtype=bool)
    for roots_ in (np.arange(len(sets)), np.arange(len(sets)) // 2):
        found = shingle_join.may_link(sketches, sizes, roots_)
        assert found[(linked & (roots_[:, None] != roots_)).any(axis=1)].all()
        far = (sizes > 200) & ~((100 * shared >= 60 * union) & ~np.eye(len(sets), dtype=bool)).any(axis=1)
        assert far.sum() >= 6 and not found[far].any()


def test_texts_that_share_a_passage_do_not_travel_whole(spark, monkeypatch):
    """What is compared whole grows with near copies, not with the texts that quote the same passage."""
    dealt = []
    meetings = shingle_join._meetings

    def watched(members, weight, limit):
        if limit == shingle_join.BLOCK_GRAMS:
            dealt.append(members.count())
        return meetings(members, weight, limit)

    monkeypatch.setattr(shingle_join, "_meetings", watched)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join([*passage, *(f"own{k}x{i}" for i in range(60))]) for k in range(30)]
    documents = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.link_texts(documents).collect()}
    assert found == {i: i for i in range(30)} | {30: 0}
    assert sum(dealt) <= 4


def test_only_ngrams_of_several_texts_travel(spark):
    own = [" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcdef"]
    texts = spark.createDataFrame([(text,) for text in [*own, own[0] + " end"]], "text string").repartition(3)
    levels = spark.sparkContext.broadcast(np.zeros(shingle_join.SLOTS, np.int8))
    several = spark.sparkContext.broadcast(shingle_join._several(texts, levels, shingle_join.LEAST_BITS))
    sent = shingle_join._postings(texts, levels, several).groupBy("set").count().collect()
    alike = {shingle_join._fingerprint(shingle_join.shingles(text)) for text in (own[0], own[0] + " end")}
    assert {row["set"] for row in sent} == alike


def test_groups_dealt_in_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_GRAMS", 300)
    monkeypatch.setattr(shingle_join, "BLOCK_SKETCHES", 5000)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words[:k], f"own{k}", *words[k + 1 :]]) for k in range(60)]
    far = [" ".join([*words[:30], *(f"far{k}x{i}" for i in range(30))]) for k in range(20)]
    documents = spark.createDataFrame(list(enumerate(texts + far)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.link_texts(documents).collect()}
    assert found == {i: 0 for i in range(60)} | {i: i for i in range(60, 80)}


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.link_texts(empty).count() == shingle_join.one_of_each(empty).count() == 0
    names = "doc_id long, text string, id long, text_key long, kept boolean, set long, n int, hashes int"
    rows = [(i, "one two three four five six", 1, 2, True, 3, 4, 5) for i in range(2)]
    kept = shingle_join.one_of_each(spark.createDataFrame(rows, names))
    assert [r["doc_id"] for r in kept.collect()] == [0] and len(kept.columns) == 8


def test_texts_that_share_an_id_are_kept_apart(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (2, one), (2, two), (3, two), (4, three), (4, three), (4, three + " "), (None, one)]
    kept = shingle_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r["doc_id"] or 0, r["text"].strip()) for r in kept)
    assert found == [(0, one), (1, one), (2, two), (4, three)]


def test_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((40, 16))
    vectors = [c + random_.standard_normal(16) * 0.1 for c in centres for _ in range(5)] + [centres[0]] * 30
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    links = [(i, j) for i in range(len(unit)) for j in range(i) if near[i, j] and i % 2 == j % 2]
    expected = roots([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for row in near_vectors.link_vectors(table).collect():
        i = row["vec_id"]
        assert row["component_id"] == expected[i] and row["kept"] == (expected[i] == i)
        assert row["n_links"] == sum(i in link for link in links)


def test_pairs_in_a_crowded_label_are_found(spark):
    random_ = np.random.default_rng(4)

    def beside(centres, cosine):
        """Unit vectors at this cosine from the given ones."""
        away = random_.standard_normal(centres.shape)
        away -= (away * centres).sum(axis=1, keepdims=True) * centres
        away /= np.linalg.norm(away, axis=1, keepdims=True)
        return cosine * centres + math.sqrt(1 - cosine**2) * away

    topic = np.zeros((6000, 64))
    topic[:, 0] = 1
    crowd = beside(topic, math.sqrt(0.8))
    vectors = np.concatenate([crowd, beside(crowd[:1000], 0.94)])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["component_id"] for r in near_vectors.link_vectors(table, window=16).collect()}
    near = vectors @ vectors.T >= 0.93
    expected = roots(range(len(vectors)), [(int(i), int(j)) for i, j in zip(*np.nonzero(near), strict=True) if j < i])
    assert found == expected


def test_long_chains_and_stars_are_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 5000)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1400)}


def test_links_between_members_of_groups_survive_common_passages(spark):
    """Two texts link, and each links with the head of its own group, but not with the other's."""
    pick = random.Random(5)

    def some(n):
        return [f"{pick.random():.9f}" for _ in range(n)]

    def text(*runs):
        return " ".join(word for run in runs for word in run)

    # a and b share 140 of 180 shingles; each shares 160 of 205 with the longer text that holds it.
    both = some(144)
    a, b = [both, some(20)], [both, some(20)]
    quoting = [text(both[:100], some(100)) for _ in range(28)]
    texts = [*quoting, text(*a, some(45)), text(*b, some(45)), text(*a), text(*b)]

    def grams(t):
        words = t.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = [grams(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    assert (31, 30) in links
    want = roots(range(len(texts)), links)
    for order in (1, -1):
        rows = [(i, t) for i, t in enumerate(texts)][::order]
        got = {x.doc_id: x.component_id for x in shingle_join.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == want
