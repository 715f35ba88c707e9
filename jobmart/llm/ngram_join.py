"""Similarity join of texts on word n-grams, with partition-and-enumerate signatures.

Two texts link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. Sets are compared only inside bands of similar size. In a
band the threshold bounds how many elements two linked sets can differ in. The
hash range is divided into groups of three parts, more groups than half that
bound, so linked sets differ in at most one element in some group, and agree
there on two of its three parts. Each set therefore emits one signature for
every two parts of every group: linked sets always share a signature, and no
link is lost.

Sets that share signatures form clusters. A passage that many texts quote can
chain texts together that don't link, so clusters of more than one block are
split again: of two linked sets, the rarest common element is among the rarest
few of both. Each cluster's sets then meet in blocks, where their exact
intersections are counted, so no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.graph import component_roots
from ..session import materialize
from .batches import forest, group_starts, whole_groups
from .shingles import mix, shingle_sets

#: Parts in a group, and how many of them a signature covers.
PARTS, COVERED = 3, 2
#: A band reaches from its smallest size to this many times that size.
BAND_WIDTH = 1.5
#: Sets compared at once: a block holds up to about this many of a cluster.
BLOCK = 256
#: Sets a task remembers, so that copies within a task emit signatures once.
REMEMBERED = 1 << 20
#: Into how many shares the texts with one element are dealt.
SHARES = 64

_PAIRS = list(combinations(range(PARTS), COVERED))


def size_bands(largest: int, percent: int) -> list[tuple[int, int]]:
    """Bands (smallest, largest size) such that any two sizes that can link share a band."""
    bands, top = [], 0
    while top < largest:
        low = -(-percent * (top + 1) // 100)
        top = max(top + 1, int(low * BAND_WIDTH))
        bands.append((low, top))
    return bands


@lru_cache(maxsize=4096)
def _layout(top: int, percent: int) -> tuple[int, int, np.ndarray]:
    """For sets of up to ``top`` elements: groups, empty groups allowed for, and where the parts begin.

    With that many groups beyond what the differences can spoil, a set with few
    empty groups shares a non-empty signature with each partner.
    """
    differences = 2 * top * (100 - percent) // (100 + percent)
    needed = differences // (PARTS - COVERED + 1) + 1
    spare = needed // 16
    parts = (needed + spare) * PARTS
    begins = np.array([-(-(i << 64) // parts) for i in range(1, parts)], np.uint64)
    return needed + spare, spare, begins


def signatures(elements: np.ndarray, percent: int, bands: list[tuple[int, int]]) -> np.ndarray:
    """All signatures of one set (sorted distinct hashes)."""
    found = []
    sums = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(mix(elements), out=sums[1:])
    for number, (low, top) in enumerate(bands):
        if not low <= len(elements) <= top:
            continue
        groups, spare, begins = _layout(top, percent)
        at = np.concatenate(([0], np.searchsorted(elements, begins), [len(elements)]))
        count = np.diff(at).reshape(groups, PARTS)
        part = np.diff(sums[at]).reshape(groups, PARTS)
        label = mix(np.arange(groups, dtype=np.uint64) + np.uint64(number << 32))
        keys = np.stack([mix(part[:, list(p)].sum(axis=1, dtype=np.uint64) + label + np.uint64(i)) for i, p in enumerate(_PAIRS)], 1)
        empty = np.stack([count[:, list(p)].sum(axis=1) == 0 for p in _PAIRS], 1)
        found.append(keys.ravel() if np.count_nonzero(empty.any(axis=1)) > spare else keys[~empty])
    return np.concatenate(found)


def _digest(elements: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set, as two signed integers."""
    if not len(elements):
        return 0, 0
    both = np.array([mix(elements).sum(dtype=np.uint64), mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)])
    high, low = mix(both).view(np.int64)
    return int(high), int(low)


def _profiles(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(s), *_digest(s)) for s in shingle_sets(batch.column(1), size)]
        n, high, low = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(high), pa.array(low)], ["id", "n_shingles", "high", "low"])


def _signature_rows(batches: Iterable[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    bands: list[tuple[int, int]] = []
    for batch in batches:
        keys, owners, waiting = [], [], 0
        for elements in shingle_sets(batch.column(0), size):
            low = _digest(elements)[1]
            if not len(elements) or low in seen:
                continue
            if len(seen) >= REMEMBERED:
                seen.clear()
            seen.add(low)
            # A set also belongs to the bands above its own that partners up to 100 / percent times its size fall into.
            if not bands or percent * (bands[-1][1] + 1) <= 100 * len(elements):
                bands = size_bands(200 * len(elements) // percent, percent)
            own = signatures(elements, percent, bands)
            keys.append(own)
            owners.append(np.full(len(own), low, np.int64))
            waiting += len(own)
            if waiting > 500_000:
                yield _pairs(keys, owners)
                keys, owners, waiting = [], [], 0
        if keys:
            yield _pairs(keys, owners)


def _pairs(keys: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
    """Signatures with their owners; each signature once.

    Owners of one signature are tied right here: each shares a signature of
    their own with the smallest of them. Near copies have hundreds of signatures in
    common and need a single tie, and one that very many texts have is one row a batch.
    """
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    least = np.minimum.reduceat(owner, first)
    hub = np.repeat(least, np.diff(np.append(first, len(key))))
    ties = np.unique(np.stack((hub, owner), 1)[hub != owner], axis=0)
    tie = mix(mix(ties[:, 0].view(np.uint64)) + ties[:, 1].view(np.uint64))
    # Back in the order of the texts, where runs of one owner take little room.
    back = np.argsort(order[first])
    key = np.concatenate((key[first][back], tie, tie)).view(np.int64)
    owner = np.concatenate((least[back], ties[:, 0], ties[:, 1]))
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(owner)], ["signature", "owner"])


def _ties(rows: DataFrame, key: str, node: str) -> DataFrame:
    """(src, dst): each node tied to the smallest of its key, by way of the smallest in its share of the key's rows."""
    share = F.pmod(F.xxhash64(node), F.lit(SHARES))
    near = materialize(rows.select(key, F.col(node).alias("src"), F.min(node).over(Window.partitionBy(key, share)).alias("dst")))
    minima = near.select(key, F.col("dst").alias("src")).distinct()
    far = minima.select("src", F.min("src").over(Window.partitionBy(key)).alias("dst"))
    return near.select("src", "dst").unionByName(far)


def _element_rows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, elements in enumerate(shingle_sets(batch.column("text"), size)):
            owner = pa.array(np.full(len(elements), batch.column("id")[row].as_py(), np.int64))
            yield pa.RecordBatch.from_arrays([owner, pa.array(elements.view(np.int64))], ["id", "element"])


def _split_clusters(texts: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, cluster) of the texts that may link with another one; linked texts share a cluster.

    Linked sets have at least ``percent`` of each one's elements in common. Put
    in one order, rarest first, a set's first common element therefore has that
    many elements from it to the end. Only elements up to there tie texts
    together, and elements of a single text tie nothing.
    """
    elements = texts.mapInArrow(lambda b: _element_rows(b, words), "id long, element long")
    times = elements.groupBy("element").agg(F.count("*").alias("times")).filter("times > 1")
    rare = (
        elements.join(times, "element")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("times", "element"))).alias("shared"))
        .join(sizes, "id")
        .withColumn("first", F.size("shared") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
        .filter("first > 0")
        .select("id", F.explode(F.slice("shared", F.lit(1), F.col("first"))["element"]).alias("element"))
    )
    roots = component_roots(_ties(rare, "element", "id"))
    return roots.unionByName(roots.select(F.col("component").alias("node"), "component").distinct()).toDF("id", "cluster")


def _with_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), size)]
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
        values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        elements = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
        names = ["id", "copies", "cluster", "block", "blocks"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), elements], [*names, "elements"])


def common_elements(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many elements each two of n sets share."""
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), np.float64)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        some = np.zeros((n, int(column[b - 1]) - first + 1), np.float32)
        some[owner[a:b], column[a:b] - first] = 1
        total += some @ some.T
    return total


def _links(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """For each set with links in its block: one linked set, and how many texts it links with."""
    keys = ["cluster", "one", "other"]
    for table in whole_groups(batches, keys):
        starts = [*group_starts(table, keys).tolist(), table.num_rows]
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        one, other = table["one"].to_numpy(), table["other"].to_numpy()
        lists = table["elements"].combine_chunks()
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.chunk(0)
        at, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        out: list[tuple[int, int, int]] = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            size = np.diff(at[a : b + 1])
            shared = common_elements(np.repeat(np.arange(b - a), size), values[at[a] : at[b]], b - a)
            linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
            np.fill_diagonal(linked, False)
            if one[a] != other[a]:
                linked &= block[a:b, None] != block[None, a:b]
            if linked.any():
                number = linked @ copies[a:b]
                root = dict(forest(linked))
                out += [(int(ids[a + i]), int(ids[a + root.get(i, i)]), int(number[i])) for i in np.flatnonzero(number)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["src", "dst", "links"])


def similar_texts(documents: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its set size, its number of links and its component.

    Columns: the id, ``n_shingles`` (distinct n-grams of ``words`` words; a
    shorter text is one n-gram), ``component_id`` (the smallest id reachable by
    links, itself included) and ``n_links`` (other documents linked directly).
    Texts link when ``100 * intersection >= percent * union``. Null, empty and
    blank texts have no n-gram and link with nothing. Ids are integers; repeated
    rows count as copies of each other, and a null id stays null. Other columns
    are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = materialize(
        texts.mapInArrow(lambda b: _profiles(b, words), "id long, n_shingles long, high long, low long")
    )
    sets = materialize(
        profiles.filter("n_shingles > 0").groupBy("high", "low").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("n_shingles").alias("n"))
    )
    emitted = texts.select("text").mapInArrow(lambda b: _signature_rows(b, words, percent), "signature long, owner long")
    together = emitted.select(F.col("owner").alias("src"), F.min("owner").over(Window.partitionBy("signature")).alias("dst"))
    clusters = component_roots(together)
    clusters = materialize(clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct()))
    members = sets.join(clusters.withColumnRenamed("node", "low"), "low").select("id", "copies", "n", F.col("component").alias("cluster"))
    large = members.groupBy("cluster").count().filter(F.col("count") > BLOCK).select("cluster")
    crowded = materialize(members.join(large, "cluster", "left_semi").select("id", "copies", "n"))
    split = _split_clusters(texts.join(crowded.select("id").distinct(), "id"), crowded.select("id", "n"), words, percent)
    members = materialize(members.join(large, "cluster", "left_anti").unionByName(crowded.join(split, "id")).drop("n"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    members = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    candidates = (
        texts.join(members, "id")
        .select("id", "text", "copies", "cluster", "block", "blocks")
        .mapInArrow(
            lambda b: _with_sets(b, words), "id long, copies long, cluster long, block long, blocks long, elements array<long>"
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", "partner"), "other": F.greatest("block", "partner")})
        .drop("partner", "blocks")
        .repartition("cluster", "one", "other")
        .sortWithinPartitions("cluster", "one", "other")
    )
    found = materialize(candidates.mapInArrow(lambda b: _links(b, percent), "src long, dst long, links long"))
    counts = found.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    roots = component_roots(found.select("src", "dst")).withColumnRenamed("node", "id")
    classes = (
        sets.join(counts, "id", "left")
        .join(roots, "id", "left")
        .select(
            "high",
            "low",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return profiles.join(classes, ["high", "low"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
