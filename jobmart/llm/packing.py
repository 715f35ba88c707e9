"""Pack documents into fixed-length training sequences.

Token counts are whole numbers up to the sequence length, so the packing problem
is fully described by how many pieces have each length: a table of at most
``capacity`` rows, whatever the number of documents. It is solved in two steps.
The Martello-Toth reduction fixes sequences that provably belong to an optimal
packing, because their contents dominate everything else that would fit beside
the longest piece. Best fit, longest pieces first, packs the rest. The solution
is a list of runs (pieces of one length, so many to a sequence, in consecutive
sequences), and each piece finds its place by its number among the pieces of
its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

#: Groups that the pieces of one length are numbered in; no length is numbered in one task.
NUMBERING_GROUPS = 64
#: Parts of texts whose ids a worker keeps.
REMEMBERED = 500_000
#: The id after each document.
SEPARATOR = 0

#: Parts that no token crosses. They end at white space, and where a Latin letter stands before an ASCII mark or digit.
_PARTS = re.compile(r"[^A-Za-zÀ-ÖØ-öø-ÿ \n]*+[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])|[^ \n]+")


class Packing:
    """Runs of equal pieces, from counts by length."""

    def __init__(self, capacity: int, counts: dict[int, int]):
        self.capacity = capacity
        self.left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
        self.numbered = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._reduce()
        self._best_fit()

    def _place(self, length: int, first: int, sequences: int, each: int, offset: int) -> None:
        """Put ``each`` pieces into each of ``sequences`` consecutive sequences, from ``offset`` on."""
        self.runs.append((length, self.numbered[length], each, first, offset))
        self.numbered[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]

    def _open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _reduce(self) -> None:
        """Fix sequences whose contents dominate all others that hold their longest piece."""
        changed = True
        while changed:
            changed = False
            for longest in list(self.left):
                while longest in self.left:
                    partner = self._dominating_partner(longest)
                    if partner is None:
                        break
                    n = self.left[longest]
                    if partner == 0:
                        self._place(longest, self._open(n), n, 1, 0)
                    elif partner == longest:
                        if n < 2:
                            break
                        self._place(longest, self._open(n // 2), n // 2, 2, 0)
                    else:
                        n = min(n, self.left[partner])
                        first = self._open(n)
                        self._place(longest, first, n, 1, 0)
                        self._place(partner, first, n, 1, longest)
                    changed = True

    def _dominating_partner(self, longest: int) -> int | None:
        """What best goes beside a piece: nothing (0), a length, or None if no choice dominates."""
        room = self.capacity - longest
        others = {n: c - (n == longest) for n, c in self.left.items() if n <= room}
        others = {n: c for n, c in others.items() if c}
        if not others:
            return 0
        if room in others:
            return room
        smallest = min(others)
        second = smallest if others[smallest] > 1 else min((n for n in others if n != smallest), default=self.capacity)
        return max(others) if smallest + second > room else None

    def _best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that has room."""
        rooms: dict[int, list[tuple[int, int]]] = {}
        for length in list(self.left):
            while length in self.left:
                n = self.left[length]
                room = min((r for r in rooms if r >= length), default=None)
                if room is None:
                    room = self.capacity
                    each = min(n, room // length)
                    first, open_ones = self._open(n // each), n // each
                else:
                    first, open_ones = rooms[room].pop()
                    each = min(n, room // length)
                    if not rooms[room]:
                        del rooms[room]
                used = min(open_ones, n // each)
                self._place(length, first, used, each, self.capacity - room)
                if used < open_ones:
                    rooms.setdefault(room, []).append((first + used, open_ones - used))
                if room > each * length:
                    rooms.setdefault(room - each * length, []).append((first, used))


def fit(runs: np.ndarray, capacity: int, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of pieces given by length and number; runs are sorted by length and first number."""
    order = np.searchsorted(runs[:, 0] * (1 << 48) + runs[:, 1], length * (1 << 48) + number, "right") - 1
    _, start, each, first, offset = runs[order].T
    place = number - start
    return first + place // each, offset + place % each * length


@lru_cache(maxsize=2)
def _encoder(path: str):
    """Ids of a text as 32-bit bytes. Parts are encoded once: letters and marks share no token in this kind of vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    suffix = tokenizer.model.end_of_word_suffix
    last = np.array([bool(suffix) and (tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(tokenizer.get_vocab_size())])
    special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)", re.I)
    known: dict[str, bytes] = {}

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(parts: Iterable[str]) -> None:
        """Encode new parts, all words in one go: each has one token that ends a word, its last."""
        words = list(filter(str.isalpha, parts))
        ids = ids_of(" ".join(words))
        ends, data = (4 * np.flatnonzero(last[ids]) + 4).tolist(), ids.tobytes()
        if len(ends) == len(words):
            known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        for part in parts:
            if part not in known:
                known[part] = ids_of(part).tobytes()

    def encode(text: str) -> bytes:
        if special.search(text):
            # A special token may join parts.
            return ids_of(text).tobytes()
        parts = _PARTS.findall(text)
        if new := set(parts).difference(known):
            if len(known) > REMEMBERED:
                known.clear()
                new = set(parts)
            learn(new)
        return b"".join(map(known.__getitem__, parts))

    return encode


def _pieces(batches: Iterable[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, end = _encoder(tokenizer), np.array([SEPARATOR], "<u4").tobytes()
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py() or "") + end
            for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                piece = ids[at : at + 4 * capacity]
                rows.append((key, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["id", "piece", "start", "length", "ids_crc32"])


def pack_documents(documents: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """One row per piece with the sequence that holds it.

    A document is its text's ids (null: none) and a closing 0. Only documents
    longer than ``capacity`` are cut, into pieces of that length; the last may
    be shorter. Columns: the id, ``piece`` (from 0), ``start`` (its document's
    ids before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset``. Rows with null or
    repeated ids are documents like any other. Other columns are ignored.

    ``tokenizer`` is a ``tokenizers`` file whose pre-tokenizer drops white space,
    readable on every executor.
    """
    pieces = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda b: _pieces(b, tokenizer, capacity), "id long, piece long, start long, length long, ids_crc32 long"
    )
    pieces = materialize(pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(NUMBERING_GROUPS))))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # No more rows than capacity times NUMBERING_GROUPS, so it can be sent to every executor.
    offsets = sizes.select(
        "length", "part", F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    # No more rows than capacity.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(Packing(capacity, counts).runs), np.int64).reshape(-1, 5)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = fit(runs, capacity, length, number)
            kept = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)], [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            )

    inside = Window.partitionBy("length", "part").orderBy("id", "piece")
    return (
        pieces.withColumn("number", F.row_number().over(inside) - 1)
        .join(F.broadcast(offsets), ["length", "part"])
        .withColumn("number", F.col("number") + F.col("before"))
        .mapInArrow(place, f"`{id_col}` long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
