"""Fill-in-the-middle cuts, exact vector search and Merkle manifests against plain calculations."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from jobmart.llm import manifest
from jobmart.llm.fill_in_middle import Marks, fill_in_middle, restored_text
from jobmart.llm.manifest import build_manifest, check_leaves
from jobmart.llm.vector_search import nearest_vectors

UNITS = {"lines": r"[^\n]*\n|[^\n]+", "words": r"[^\s]*\s|[^\s]+", "characters": r"(?s)."}
# Texts made up for the test: empty and missing ones, accents, emoji, marks, blank lines and one very long text.
TEXTS = ["", None, "one", "one\n", "\n\n\n", "é ü\n漢字 🎉\n\nlast", "has a <M> in it\nand more", " a  b \n", "a <\nP> b\n<\n", "word\n" * 40_000]


def _cut(row_id, text, unit, percent, suffix_first):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"7:{'' if row_id is None else row_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return row_id, len(units), "plain", None, None, text, text
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return row_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


@pytest.mark.parametrize("unit", UNITS)
def test_cuts_equal_a_plain_calculation(spark, unit):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 6)] + [(None, "no id\nbut text", "x"), (3, "same id\nother\ntext", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string")
    cut = fill_in_middle(documents, "doc_id", "text", unit, percent=80, suffix_first=30)
    found = cut.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(_cut(i, t, unit, 80, 30)) for i, t, _ in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_cuts_of_an_empty_table_and_unsafe_marks(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
    with pytest.raises(ValueError):
        Marks("<P>", "<S>", "P>")
    with pytest.raises(ValueError):
        Marks("<P>", "<P>", "<M>")


def _nearest(rows, k):
    usable = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    found = []
    for a, (query, x) in enumerate(usable):
        if query is not None and query % 5 == 0:
            others = sorted((-sum(p * q for p, q in zip(x, y, strict=False)), i) for b, (i, y) in enumerate(usable) if a != b)[:k]
            found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(others)]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 100.0, 2e6])
def test_nearest_vectors_equal_brute_force(spark, size):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, size) for _ in range(4)]) for i in range(200)]
    # Many ties, copies, an id that repeats, short vectors, and vectors that take no part.
    rows += [(i, [size * draw.choice([0.0, 1.0]) for _ in range(4)]) for i in range(200, 400)] + [(5, [size] * 4), (405, [size]), (410, [])]
    rows += [(415, None), (420, [1.0, None, 1.0, 1.0]), (425, [math.nan] * 4), (430, [math.inf] * 4)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    found = nearest_vectors(vectors, "vec_id", "embedding", F.col("vec_id") % 5 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == _nearest(rows, 5)


def test_nearest_vectors_of_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id long, v array<double>")
    assert [tuple(r) for r in nearest_vectors(vectors, "id", "v", F.col("id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest_vectors(vectors.limit(0), "id", "v", F.lit(True)).count() == 0


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves):
    """The root, and for each leaf the digests before and after its path at every level."""
    paths, nodes, width = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            place = i // width
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            path.append((run[: place % 8], run[place % 8 + 1 :]))
        nodes = [_hash(*nodes[a : a + 8]) for a in range(0, len(nodes), 8)]
        width *= 8
    return nodes[0], paths


def _checked(rows, received):
    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    groups = [sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for n in names]
    trees = [_tree([_leaf(r) for r in g]) for g in groups]
    root, above = _tree([t[0] for t in trees])
    found = []
    for group, (subroot, paths), top in zip(groups, trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            folded = _leaf((*row[:2], received(row)))
            for before, after in path + top:
                folded = _hash(*before, folded, *after)
            proof = "".join(h for before, after in path + top for h in (*before, *after))
            found.append((row[0], _leaf(row), subroot, root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize(("count", "few"), [(1, 32768), (2, 32768), (9, 0), (150, 32768), (150, 20), (150, 0)])
def test_manifest_equals_a_plain_calculation(spark, count, few, monkeypatch):
    monkeypatch.setattr(manifest, "FEW", few)
    parts = ["de", "en", "en", "en", "en", "z", "é", None] + [f"p{i}" for i in range(9)]
    rows = [(i, parts[i % len(parts)] if i < 60 else "en", f"Text {i}" if i % 4 else None) for i in range(count)]
    if count > 100:
        # Repeated rows, a repeated id, missing ids and values that only their lengths tell apart.
        rows += [rows[7], (8, "en", "other"), (None, "en", "a"), (None, None, None), (900, "1:a", "-"), (901, "-", "1:a")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, lang string, text string, leaf string")
    lost = F.when(F.col("id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = check_leaves(build_manifest(table, "id", "lang", ["id", "lang", "text"], {"text": lost})).collect()
    expected = _checked(rows, lambda r: r[2].lower() if r[2] and r[0] is not None and r[0] % 3 == 0 else r[2])
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_manifest_of_an_empty_table(spark):
    built = build_manifest(spark.createDataFrame([], "id long, lang string"), "id", "lang", ["id", "lang"])
    assert built.root is None
    assert check_leaves(built).count() == 0
