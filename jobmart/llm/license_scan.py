"""Licence notices in documents: MinHash bands find templates, exact containment confirms them.

Each template is compared with overlapping windows of its own length, one at
every word. A window's MinHash signature is cut into bands, and a template with
an equal band is a candidate. At the standard settings a window that holds four
fifths of a template's word triples misses it in all bands less than once in
100,000 times. A candidate counts when the window really holds that share of the
template's triples. Windows with too few template triples for that get no
signature.

Templates are the short notices below and the full licence texts in the folder
``licences``, named by their licence ids.

Licences share much of their wording, so one notice can hold enough of several
templates. The one with most triples there names it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import PUNCTUATION, mix, words_of

WORDS, BANDS, ROWS, CONTAINED = 3, 20, 2, 0.8

#: Stands for the licence expression that follows the template.
SPDX = "SPDX"

_GNU = "it under the terms of the GNU {} License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Licences as notices name them, whatever verb comes before.
_NAMED = (
    ("Apache-2.0", "Apache License"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD", "BSD License"),
    ("GPL", "GNU General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("AGPL", "GNU Affero General Public License"),
    ("MPL", "Mozilla Public License"),
    ("EPL", "Eclipse Public License"),
    ("BSL-1.0", "Boost Software License"),
)

#: Notices by licence id. Longer ones are the standard wording that files carry.
NOTICES = (
    ("All-Rights-Reserved", "All rights reserved."),
    (SPDX, "SPDX-License-Identifier:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        ' (the "Software"), to deal in the Software without restriction',
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", _GNU.format("General Public", ";", "2")),
    ("GPL-3.0-or-later", _GNU.format("General Public", ",", "3")),
    ("LGPL-2.0-or-later", _GNU.format("Library General Public", ";", "2")),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public", ";", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public", ",", "3")),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public", ",", "3")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"
        " the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in _CC),
    *((f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for kind, name in _CC.items()),
    *((licence, f"under the {name}") for licence, name in _NAMED),
    *((licence, f"under the terms of the {name}") for licence, name in _NAMED),
)


def full_texts() -> list[tuple[str, str]]:
    """The full licence texts by licence id."""
    files = sorted((resources.files(__package__) / "licences").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files]


def _triples(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - WORDS + 1)
    total = np.zeros(n, np.uint64)
    for k in range(WORDS):
        total = mix(total + words[k : k + n] + np.uint64(k))
    return total


_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


def _bands(lows: np.ndarray) -> np.ndarray:
    """Band keys from the lowest hashes, last axis first to last seed."""
    rows = lows.reshape(*lows.shape[:-1], BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:-1])
    for r in range(ROWS):
        key = mix(key + rows[..., r])
    return key


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest value of each window of ``size`` rows, by windows of doubling size."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass
class Group:
    """The templates of one length in triples."""

    width: int
    members: list[int]
    known: np.ndarray
    # A window with fewer places of known triples can't hold enough of any member.
    needed: int


@dataclass
class Templates:
    """Notices ready for matching; the groups with the least places needed come first."""

    licences: list[str]
    triples: list[np.ndarray]
    bands: np.ndarray
    known: np.ndarray
    groups: list[Group]

    @classmethod
    def of(cls, notices: Iterable[tuple[str, str]]) -> Templates:
        names, texts = zip(*notices, strict=True)
        triples = [_triples(w) for w in words_of(pa.array(texts), PUNCTUATION)]
        if short := [t for t, x in zip(texts, triples, strict=True) if not len(x)]:
            raise ValueError(f"a notice needs at least {WORDS} words: {short}")
        bands = np.stack([_bands(mix(t[:, None] ^ _SEEDS).min(axis=0)) for t in triples])
        groups = []
        for width in {len(t) for t in triples}:
            members = [i for i, t in enumerate(triples) if len(t) == width]
            # Repeats of a triple in the template all count when the window holds it once.
            fewest = min(len(np.unique(triples[i])) for i in members) - int((1 - CONTAINED) * width + 1e-9)
            groups.append(Group(width, members, np.unique(np.concatenate([triples[i] for i in members])), max(1, fewest)))
        groups.sort(key=lambda g: (g.needed, g.width))
        return cls(list(names), triples, bands, np.unique(np.concatenate(triples)), groups)

    def find(self, words: np.ndarray) -> list[tuple[int, int, float]]:
        """(template, first triple, share of it found), one for each notice."""
        text = _triples(words)
        if not len(text):
            return []
        hits = _places_of(self.known, text)
        found = []
        for group in self.groups:
            if group.needed > len(hits):
                break
            for first, last in _dense_starts(hits[_places_of(group.known, text[hits])], group, len(text)):
                for start in range(first, last + 1, 4096):
                    part = text[start : min(last + 1, start + 4096) + group.width - 1]
                    found += [(i, start + at, share) for i, at, share in self._windows(part, group)]
        best: list[tuple[int, int, float]] = []
        for i, start, share in sorted(found):
            if best and best[-1][0] == i and start < best[-1][1] + len(self.triples[i]):
                # Of equal windows, one that begins as the template does shows the place.
                opening = self.triples[i][0]
                if share > best[-1][2] or (share == best[-1][2] and text[start] == opening != text[best[-1][1]]):
                    best[-1] = (i, start, share)
            else:
                best.append((i, start, share))
        return self._strongest(text, best)

    def _strongest(self, text: np.ndarray, found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
        """Leave out templates whose triples in the text belong mostly to a template with more of them there."""
        chosen, taken = [], np.zeros(len(text), bool)
        for i, start, share in sorted(found, key=lambda f: (-f[2] * len(self.triples[f[0]]), f)):
            places = start + np.flatnonzero(np.isin(text[start : start + len(self.triples[i])], self.triples[i]))
            if 2 * np.count_nonzero(taken[places]) <= len(places):
                taken[places] = True
                chosen.append((i, start, share))
        return sorted(chosen)

    def _windows(self, part: np.ndarray, group: Group) -> Iterator[tuple[int, int, float]]:
        size = min(group.width, len(part))
        keys = _bands(_lowest(mix(part[:, None] ^ _SEEDS), size))
        for i in group.members:
            starts = np.flatnonzero((keys == self.bands[i]).any(axis=1))
            if len(starts):
                shares = _shares(self.triples[i], part, size)[starts]
                for at in np.flatnonzero(shares >= CONTAINED):
                    yield i, int(starts[at]), float(shares[at])


def _places_of(known: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where the text has one of the known triples, which are sorted."""
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, text), len(known) - 1)] == text)


def _dense_starts(hits: np.ndarray, group: Group, length: int) -> Iterator[tuple[int, int]]:
    """First and last start of each run of windows that have enough of the group's triples."""
    if len(hits) < group.needed:
        return
    begin, end = hits[: len(hits) - group.needed + 1], hits[group.needed - 1 :]
    dense = end - begin < group.width
    firsts = np.maximum(0, end[dense] - group.width + 1)
    lasts = np.minimum(begin[dense], max(0, length - group.width))
    if len(firsts):
        gaps = np.flatnonzero(firsts[1:] > lasts[:-1] + 1)
        yield from zip(firsts[[0, *(gaps + 1)]].tolist(), lasts[[*gaps, -1]].tolist(), strict=True)


def _shares(template: np.ndarray, part: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` triples, the exact share of the template's triples in it."""
    distinct, counts = np.unique(template, return_counts=True)
    places = _places_of(distinct, part)
    which = np.searchsorted(distinct, part[places])
    order = np.argsort(which, kind="stable")
    places, which = places[order], which[order]
    # A place tells only for the windows that begin after the triple's place before it.
    before = np.full(len(places), -1)
    again = np.flatnonzero(which[1:] == which[:-1]) + 1
    before[again] = places[again - 1]
    change = np.zeros(len(part) + 1, np.int64)
    np.add.at(change, np.maximum(before + 1, places - size + 1), counts[which])
    np.subtract.at(change, places + 1, counts[which])
    return np.cumsum(change)[: len(part) - size + 1] / len(template)


_PLACES = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_EXPRESSION = re.compile(rb"[ \t]*:[ \t]*(\(*[\w.-]*\w\+?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.-]*\w\+?\)*)*)")


def scan_licences(documents: DataFrame, id_col: str, text_col: str, notices: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """One row for each notice found: the id, ``licence``, ``start`` and ``end`` (code points) and ``contained``.

    ``notices`` are (licence id, text) pairs; by default the short notices and full texts of this module.
    ``contained`` is the share of the template's word triples in the window.
    Where windows overlap, the best one of a template counts, of equal ones the first that
    begins with the template's first words, and of similar templates the one with most triples there. ``licence``
    of an SPDX line is the expression it gives. Documents without a notice, null and empty texts give no row. Repeated
    documents repeat their rows. Other columns are ignored.
    """
    templates = Templates.of(notices or (*NOTICES, *full_texts()))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, words in enumerate(words_of(batch.column(1), PUNCTUATION)):
                if not (found := templates.find(words)):
                    continue
                data = batch.column(1)[row].as_py().encode()
                places = [m.span() for m in _PLACES.finditer(data)]
                for i, first, share in found:
                    last = min(len(places), first + len(templates.triples[i]) + WORDS - 1) - 1
                    licence, stop = templates.licences[i], places[last][1]
                    if licence == SPDX and (named := _EXPRESSION.match(data, stop)):
                        licence, stop = named[1].decode(), named.end()
                    start = len(data[: places[first][0]].decode())
                    end = start + len(data[places[first][0] : stop].decode())
                    out.append((batch.column(0)[row].as_py(), licence, start, end, share))
            if out:
                ids, licences, starts, ends, shares = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(licences), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(shares)],
                    [id_col, "licence", "start", "end", "contained"],
                )

    chosen = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(scan, f"`{id_col}` long, licence string, start long, end long, contained double")
