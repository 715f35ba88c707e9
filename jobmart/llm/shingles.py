"""Sets of word shingles as sorted 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z in lower case. All
words of a stretch of text are hashed together: a running polynomial sum over
the bytes gives each word's hash as the difference of two sums, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .batches import text_bytes

#: Bytes hashed at once. Longer texts are cut at white space, which changes no hash.
STRETCH = 1 << 20

_STEP = 0x9E3779B97F4A7C15
#: Bytes between words: ASCII white space, or all ASCII characters but letters and digits.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_lower = np.arange(256, dtype=np.uint64)
_lower[65:91] += np.uint64(32)
_CODE = mix((_lower + np.uint64(1)) * np.uint64(_STEP))
_powers: list[np.ndarray] = []


def _scale(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's first n powers and their inverses modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        base = 0xD1342543DE82EF95
        _powers[:] = [np.cumprod(np.full(max(n, STRETCH), b, np.uint64)) for b in (base, pow(base, -1, 1 << 64))]
    return _powers[0], _powers[1]


def _hash_words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and how many words start before each bound."""
    inside = ~gaps[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges], after[edges - 1] = True, True
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    powers, inverses = _scale(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def _long_text(data: np.ndarray, space: np.ndarray) -> np.ndarray:
    """The word hashes of one text, hashed in stretches that end between words."""
    parts, at = [], 0
    while at < len(data):
        end = min(len(data), at + STRETCH)
        while end < len(data) and not (gaps := np.flatnonzero(space[data[max(at, end - STRETCH) : end]])).size:
            end = min(len(data), end + STRETCH)
        if end < len(data):
            end = max(at, end - STRETCH) + int(gaps[-1]) + 1
        parts.append(_hash_words(data[at:end], np.zeros(1, np.int64), space)[0])
        at = end
    return np.concatenate(parts)


def words_of(column: pa.Array, gaps: np.ndarray = SPACE) -> Iterator[np.ndarray]:
    """For each text, its words' hashes in order; ``gaps`` tells which bytes part words."""
    data, bounds = text_bytes(column)
    row, n = 0, len(bounds) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + STRETCH, "right")) - 1)
        piece = data[bounds[row] : bounds[last]]
        if len(piece) > STRETCH:
            yield _long_text(piece, gaps)
        else:
            hashes, at = _hash_words(piece, bounds[row : last + 1] - bounds[row], gaps)
            for a, b in zip(at[:-1], at[1:], strict=True):
                yield hashes[a:b]
        row = last


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted; fewer words count as one shingle, none as no shingle."""
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + mix(words[k : k + n] + np.uint64(k))
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for words in words_of(column):
        yield shingle_set(words, size)
