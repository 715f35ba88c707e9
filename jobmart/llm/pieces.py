"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces. One pass over a text reports every piece that
ends at each position, and each of them offers that position a path: the best
one up to its beginning, and itself. For unigram models the highest sum of
scores wins. For byte-pair models a piece may only follow another if merging the
two pieces' text gives just these two; exactly one path keeps to that, and it is
the one that merging the whole text would give.

No piece reaches across the beginning of a word, and in most models none joins a
letter with a mark or digit after it. Texts are cut there, and each part is encoded
once and remembered.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge
from itertools import repeat
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from .batches import with_fields

MARK = "▁"
#: Words whose ids, and pairs of pieces whose fit, a worker keeps.
REMEMBERED = 300_000
#: What unknown characters score below the worst piece.
UNKNOWN_PENALTY = 10.0

_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: As above, and cut where a Latin letter stands before an ASCII mark or digit.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PARTS = re.compile(rf"{MARK}*+[^{_LATIN}{MARK}]*+[{_LATIN}]++(?![^\x00-\x7f{MARK}])|{_WORDS.pattern}")
_ACROSS = re.compile(rf"[{_LATIN}][!-@\[-`{{-~]")


class Pieces:
    """The pieces of a model file, for texts that the model takes as they are."""

    def __init__(self, path: str, unigram: bool | None = None):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and white space as they are can be used")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.unigram = model.trainer_spec.model_type == 1 if unigram is None else unigram
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == 2)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (1, 4)}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (1, 4)}
        self.parts = None
        if all(MARK not in p.lstrip(MARK) for p in self.ids):
            # Without byte pieces, unknown characters in a row are one unknown piece, so only words are cut.
            self.parts = _PARTS if self.bytes and not any(map(_ACROSS.search, self.ids)) else _WORDS
        self.output = [b"" if p.type in (3, 5) else p.piece.replace(MARK, " ").encode() for p in model.pieces]
        self.output[self.unknown] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        self.lowest = min(self.scores.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """A short text after merging its best neighbours until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scores = list(map(self.scores.get, map(add, parts, parts[1:]), repeat(-np.inf)))
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, before: str, piece: str) -> bool:
        key = before, piece
        if key not in self.fits:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            # What would merge into one piece can't stay two.
            apart = not before or before + piece not in self.ids
            self.fits[key] = apart and self._merged(before + piece) == ([before, piece] if before else [piece])
        return self.fits[key]

    def best_path(self, text: str) -> list[str]:
        """The pieces of a text, unknown characters standing for themselves."""
        found = self.automaton.iter(text)
        if not self.ids.keys() >= set(text):
            found = merge(found, [(i, c) for i, c in enumerate(text) if c not in self.ids], key=itemgetter(0))
        last = [""] * (len(text) + 1)
        if self.unigram:
            score = [0.0] + [-np.inf] * len(text)
            for end, piece in found:
                total = score[end + 1 - len(piece)] + self.scores.get(piece, self.lowest)
                if total > score[end + 1]:
                    score[end + 1], last[end + 1] = total, piece
        else:
            fits = self.fits
            for end, piece in found:
                begin = end + 1 - len(piece)
                # Only one piece can end a valid path here, and none can follow where no path ends.
                if last[end + 1] or (begin and not last[begin]):
                    continue
                fit = fits.get((last[begin], piece))
                if self._fit(last[begin], piece) if fit is None else fit:
                    last[end + 1] = piece
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.best_path(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """A text's ids as little-endian 32-bit numbers."""
        if not text:
            return b""
        text = self.prefix + text.replace(" ", MARK)
        known, found = self.words, []
        for word in self.parts.findall(text) if self.parts else [text]:
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[word] = self._word(word)
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: Iterable[int]) -> str:
        data = b"".join(map(self.output.__getitem__, ids))
        return (data[1:] if self.prefix and data[:1] == b" " else data).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def encode_pieces(documents: DataFrame, id_col: str, text_col: str, model: str) -> DataFrame:
    """One row per document: the id and ``ids``, its text's piece ids.

    Null and empty texts have no ids. Characters outside the model become bytes
    where it has them, else the unknown piece. ``model`` is a file that every
    executor can read. Repeated rows stay; other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            found = [pieces.encode(t.as_py() or "") for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "ids"])

    chosen = documents.select(F.col(id_col), F.col(text_col).alias("_text"))
    return chosen.mapInArrow(encode, with_fields(chosen.drop("_text").schema, ids=ArrayType(IntegerType())))


def decode_pieces(encoded: DataFrame, ids_col: str, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ids (null: empty), and ``ids_crc32`` of the ids as 32-bit numbers."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            lists = [np.zeros(0, "<i4") if x.values is None else x.values.to_numpy().astype("<i4") for x in batch.column(ids_col)]
            texts = [pieces.decode(x.tolist()) for x in lists]
            sums = [zlib.crc32(x.tobytes()) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string()), pa.array(sums, pa.int64())], [*batch.schema.names, "decoded", "ids_crc32"]
            )

    return encoded.mapInArrow(decode, with_fields(encoded.schema, decoded=StringType(), ids_crc32=LongType()))
