"""Similarity joins and exact copies against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from jobmart.llm import ngram_join
from jobmart.llm.exact_copies import encode_filter, exact_copies, merge_filters
from jobmart.llm.ngram_join import similar_texts, size_bands
from jobmart.llm.vector_join import similar_vectors


def classes(ids, links):
    """(component, links) by id."""
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    number = Counter()
    for a, b in links:
        number.update((a, b))
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: (root(i), number[i]) for i in ids}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families of edited copies, exact copies in other case and spacing, empty and very long ones."""
    draw = random.Random(3)
    families = [[draw.choice("abcdefghijkl") * draw.randint(1, 3) for _ in range(n)] for n in (1, 2, 4, 12, 25, 60, 150)]
    rows = []
    for i in range(260):
        words = list(draw.choice(families))
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.choice("xyz")
        rows.append((i * 7 % 263, " ".join(words).upper() if i % 9 == 0 else "\n".join(words)))
    for i in range(60):  # texts of their own around a passage that all of them quote
        own = [str(draw.random()) for _ in range(draw.randint(5, 60))]
        rows.append((300 + i, " ".join([*own, *families[-2]])))
    return [*rows, (900, None), (901, ""), (902, " \t\n"), (903, "long " * 30_000), (904, "long " * 30_000 + "end")]


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 256), (5, 80, 256), (3, 90, 6), (5, 80, 6)])
def test_similar_texts_finds_every_link(spark, texts, monkeypatch, words, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    table = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, component_id string")
    sets = {i: shingles(t, words) for i, t in texts}
    links = [
        (a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = {i: (len(sets[i]), *c) for i, c in classes(sets, links).items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_texts(table, "doc_id", "text", words, percent).collect()}
    assert got == want


def test_sizes_that_can_link_share_a_band():
    for percent in (80, 90):
        bands = size_bands(400, percent)
        for large in range(1, 400):
            small = -(-percent * large // 100)
            assert any(low <= small and large <= top for low, top in bands)


def test_links_do_not_depend_on_the_sizes_met_before(spark):
    words = [f"w{i}" for i in range(217)]
    rows = [(1, " ".join(f"v{i}" for i in range(102))), (2, " ".join(words[:202])), (3, " ".join(words))]
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "doc_id", "text", words=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == {1: (100, 1, 0), 2: (200, 2, 1), 3: (215, 2, 1)}


def test_similar_vectors_counts_every_link(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] * draw.uniform(0.5, 2) + draw.normal(size=16) * 0.12).tolist(), i % 2) for i in range(200)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, rows[0][1], None), (401, rows[0][1], 0), (402, rows[0][1], 0)]
    usable = {i: (label, np.array(v)) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = [
        (a, b)
        for a, b in combinations(usable, 2)
        if usable[a][0] == usable[b][0]
        and len(usable[a][1]) == len(usable[b][1])
        and usable[a][1] @ usable[b][1] / np.linalg.norm(usable[a][1]) / np.linalg.norm(usable[b][1]) >= 0.98
    ]
    assert len(links) > 100
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.component_id, r.n_links, r.kept) for r in similar_vectors(table, "vec_id", "embedding", "label").collect()}
    assert got == {i: (c, n, c == i) for i, (c, n) in classes([r[0] for r in rows], links).items()}


def test_exact_copies_follow_normalised_bytes(spark):
    texts = ["a b", "a  b", "a\tb", "a b ", "A b", None, "", " ", " ", "é", "é", "x" * 200_000, "x" * 200_000, "a b"]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    table = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    got = {r.doc_id: tuple(r)[1:] for r in exact_copies(table, "doc_id", "text").collect()}
    first = {t: normal.index(t) for t in normal}
    assert got == {
        i: (first[t], normal.count(t), first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(normal)
    }


def test_filters_merge_without_loss():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 63, 50).astype(np.uint64)
    parts = [draw.choice(values, 80) for _ in range(3)]
    whole = {q: (r, c) for q, r, c in encode_filter(np.concatenate(parts))}
    merged: dict = {}
    for part in parts:
        for q, r, c in encode_filter(part):
            new = np.frombuffer(r, np.uint64), np.frombuffer(c, np.int64)
            merged[q] = merge_filters(merged[q], new) if q in merged else new
    assert {q: (r.tobytes(), c.tobytes()) for q, (r, c) in merged.items()} == whole


def test_empty_tables_give_empty_results(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(texts, "doc_id", "text").count() == 0
    assert exact_copies(texts, "doc_id", "text").count() == 0
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), "vec_id", "embedding", "label").count() == 0


def test_rows_without_ids_and_repeated_rows_stay(spark):
    table = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, None)], "doc_id long, text string")
    similar = similar_texts(table, "doc_id", "text", 3, 90).collect()
    assert len(similar) == 5 and [r.n_links for r in similar if r.doc_id == 3] == [3, 3]
    copies = exact_copies(table, "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in copies) == [
        (0, 0, 1, False), (0, 3, 4, False), (0, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True)
    ]
