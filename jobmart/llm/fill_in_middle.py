"""Fill-in-the-middle examples: a text is cut twice and its middle moves to the end.

The cuts fall between units: lines, words or characters. A wavelet matrix over
the classes of all bytes in a batch answers how many bytes of a class lie before
a position. A unit ends with a byte of certain classes, so the sum of their ranks
counts units, and bisection on that sum finds where a given unit ends. The text
itself is cut, joined and restored by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import text_bytes

#: Classes of a byte: not yet the end of its character, or the end of a letter, a blank or a line break.
INSIDE, LETTER, BLANK, BREAK = range(4)
#: The classes whose bytes end a unit. A last unit may lack its end.
UNITS = {"lines": (BREAK,), "words": (BLANK, BREAK), "characters": (LETTER, BLANK, BREAK)}
#: Bytes in one matrix; a longer text gets a matrix of its own.
STRETCH = 1 << 22


class WaveletMatrix:
    """Ranks over a sequence of small codes, by one bit vector for each bit of a code."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (codes >> bit & 1).astype(bool)
            packed = np.zeros((len(codes) // 64 + 1) * 8, np.uint8)
            packed[: -(-len(codes) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((bit, words, before, len(codes) - int(np.count_nonzero(ones))))
            codes = np.concatenate((codes[~ones], codes[ones]))

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs before each position."""
        first, last = np.zeros_like(at), at
        for bit, words, before, zeros in self.levels:
            ones = [before[p >> 6] + np.bitwise_count(words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1))) for p in (first, last)]
            first, last = (zeros + ones[0], zeros + ones[1]) if code >> bit & 1 else (first - ones[0], last - ones[1])
        return last - first


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of each byte of valid UTF-8."""
    codes = np.full(len(data), LETTER, np.uint8)
    codes[(data == 32) | ((data >= 9) & (data <= 13))] = BLANK
    codes[data == 10] = BREAK
    codes[:-1][data[1:] & 0xC0 == 0x80] = INSIDE
    return codes


def _cuts(data: np.ndarray, bounds: np.ndarray, draws: Sequence[np.ndarray], unit: str) -> np.ndarray:
    """For each text: its units, and the characters before its first and its second cut."""
    matrix = WaveletMatrix(byte_classes(data), 2)

    def ends(classes: Sequence[int], at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, at) for c in classes)

    start, stop = bounds[:-1], bounds[1:]
    earlier = ends(UNITS[unit], start)
    unfinished = (stop > start) & (ends(UNITS[unit], np.maximum(stop - 1, start)) == ends(UNITS[unit], stop))
    units = ends(UNITS[unit], stop) - earlier + unfinished
    found = [units]
    for wanted in np.sort([d % (units + 1) for d in draws], axis=0):
        # The smallest position that has the wanted number of ends before it, or the end of the text.
        low, high = start.copy(), stop.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = ends(UNITS[unit], middle) - earlier >= wanted
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        found.append(ends(UNITS["characters"], low) - ends(UNITS["characters"], start))
    return np.array(found)


def cut_places(texts: pa.Array, draws: Sequence[np.ndarray], unit: str) -> np.ndarray:
    """Three rows: each text's units, and the characters before its first and second cut.

    A draw modulo the number of units plus one says after how many units to cut.
    """
    data, bounds = text_bytes(texts)
    found, row = [np.zeros((3, 0), np.int64)], 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + STRETCH, "right")) - 1)
        some = bounds[row : last + 1]
        found.append(_cuts(data[some[0] : some[-1]], some - some[0], [d[row:last] for d in draws], unit))
        row = last
    return np.concatenate(found, axis=1)


@dataclass(frozen=True)
class Marks:
    """The strings in front of the prefix, the suffix and the middle.

    The first character of a mark occurs nowhere else in any mark, so no mark can
    arise where a text meets one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = self.all()
        if len(set(marks)) < 3 or any(not m or any(o[0] in m[1:] for o in marks if o) for m in marks):
            raise ValueError("marks must differ, and none may hold the first character of one beyond its own start")

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    unit: str = "lines",
    seed: str = "7",
    percent: int = 100,
    suffix_first: int = 50,
    marks: Marks = Marks(),
) -> DataFrame:
    """One row per document: its id, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle, for ``suffix_first`` percent) or ``plain``. ``percent`` of the texts
    are cut. Empty texts and those that hold a mark stay plain; their output is
    the text, and their lengths are null. A null text counts as empty. Seed and id alone decide
    the draws, so repeated ids are cut after the same draws, and a null id draws
    like an empty one. Other columns are ignored.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")

    @F.arrow_udf("units long, first long, second long")
    def places(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        found = cut_places(texts, [one.to_numpy(), other.to_numpy()], unit)
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["units", "first", "second"])

    text, at = F.col("text"), F.col("at")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    holds_mark = F.contains(text, F.lit(marks.prefix)) | F.contains(text, F.lit(marks.suffix)) | F.contains(text, F.lit(marks.middle))
    form = (
        F.when((text == "") | holds_mark | (F.col("draw2") % 100 >= percent), "plain")
        .when(F.col("draw3") % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    prefix = F.concat(F.lit(marks.prefix), F.substring(text, F.lit(1), at.first.cast("int")))
    middle = F.concat(F.lit(marks.middle), F.substring(text, (at.first + 1).cast("int"), (at.second - at.first).cast("int")))
    suffix = F.concat(F.lit(marks.suffix), F.substring(text, (at.second + 1).cast("int"), F.length(text)))
    is_cut = F.col("form") != "plain"
    return (
        documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *draws)
        .select("id", "text", form.alias("form"), places("text", "draw0", "draw1").alias("at"))
        .select(
            F.col("id").alias(id_col),
            at.units.alias("units"),
            "form",
            F.when(is_cut, at.first).alias("prefix_chars"),
            F.when(is_cut, at.second - at.first).alias("middle_chars"),
            F.when(~is_cut, text)
            .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
            .otherwise(F.concat(suffix, prefix, middle))
            .alias("output"),
        )
    )


def restored_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    middle = F.substring_index(output, marks.middle, -1)
    front = F.substring_index(output, marks.middle, 1)
    first, second = F.substring_index(front, marks.suffix, 1), F.substring_index(front, marks.suffix, -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(F.substring_index(first, marks.prefix, -1), middle, second))
        .otherwise(F.concat(F.substring_index(second, marks.prefix, -1), middle, F.substring_index(second, marks.prefix, 1)))
    )
