"""Toxicity, page text, licence notices and pieces."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from jobmart.llm.license_scan import CONTAINED, NOTICES, Templates, _dense_starts, _shares, full_texts, scan_licences
from jobmart.llm.main_text import extract_main_text, main_text, minimum_cut
from jobmart.llm.pieces import Pieces, decode_pieces, encode_pieces
from jobmart.llm.toxicity import fit_toxicity, score_toxicity

# Made up for the test: a page with an article among menus, adverts, notices and comments.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Site name and motto</header>
<div id="cookie-notice">We use cookies to make your visit better, and say so at such length that it looks like an article.</div>
<nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>
<div class="post-content"><h1>Title</h1><p>First &amp; long paragraph,   with words enough to be taken for <b>content</b> by anybody who reads it.
<div class="ad">Buy this now, it is the best thing for you and everybody else, believe us, it is really good.</div>
<p>Last para<i>graph</i><br>ends here.</p><script>var t = "</p>";</script></div>
<section id="comments"><p>I like this article very much, thanks for writing it, it was a very good read for all of us.</p></section>
<form><label>Name</label></form><footer>&copy; Somebody</footer>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == (
        "Title\nFirst & long paragraph, with words enough to be taken for content by anybody who reads it.\nLast paragraph ends here."
    )


@pytest.mark.parametrize(
    "wrapped",
    [
        '<body class="has-sidebar">{}',
        '<body><div class="content-sidebar-wrap">{}</div>',
        '<body class="nav-open"><form id="page"><div class="menu-wrap"><main><h1>Site</h1><div class="with-sidebar">{}</div></main></div></form>',
    ],
)
def test_names_of_wrappers_do_not_hide_the_article(wrapped):
    # Made up for the test: an article with comments that are articles too, and a sidebar.
    text = "The first paragraph of the article is long enough to be taken for content by anybody who reads it."
    comment = "I like this article very much, thanks for writing it, it was a very good read for all of us."
    page = f"<article><p>{text}</p></article><div id=comments><article><p>{comment}</p></article></div><div class=sidebar><p>{comment}</p></div>"
    assert text in main_text(wrapped.format(page))
    assert comment not in main_text(wrapped.format(page))
    assert main_text(wrapped.format(f"<nav><article><p>{text}</p></article></nav>")) in ("", "Site")


def test_elements_without_an_end_hide_no_text():
    # Made up for the test: paragraphs around elements that are open, closed later by another one's end tag, or formulas.
    first, last = ("This paragraph stands before the element.", "This paragraph stands after the element.")
    for tag in ("svg", "object", "select", "audio", "video", "canvas", "template"):
        for more in ("", f"<{tag}>no text</{tag}>"):
            assert main_text(f"<article><p>{first}</p><{tag} id=x><p>{last}</p>{more}</article>") == f"{first}\n{last}", tag
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E=m</annotation></semantics></math>"
    assert main_text(f"<article><p>{first} So {formula} holds.</p></article>") == f"{first} So E=m holds."
    assert main_text(f"<article><p>{first}</p><script>var x = 1;<p>{last}</p></article>") == first
    assert main_text(f"<article><p>{first}</p><script src=x /><p>{last}</p></article>") == f"{first}\n{last}"


def test_pages_of_any_kind_have_a_text(spark):
    pages = [(1, PAGE, 5), (2, None, 5), (3, "", 5), (4, "<nav>a</nav>", 5), (5, "<p" * 3000, 5), (6, "<article>" * 2000 + "<p>deep.", 5), (1, PAGE, 5)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, html string, n_chars int"), "html", ["page_id"]).collect()
    assert [(r.page_id, r.n_chars) for r in got] == [(p[0], len(main_text(p[1]))) for p in pages]
    assert got[1].text == got[2].text == got[3].text == "" and got[5].text == "deep."


def test_minimum_cut_costs_no_more_than_any_labelling():
    draw = random.Random(2)
    for _ in range(60):
        n = draw.randint(1, 8)
        weights = [draw.randint(-4, 4) for _ in range(n)]
        edges = [{} for _ in range(n)]
        for i in range(n):
            for j in range(i):
                if draw.random() < 0.5:
                    edges[i][j] = edges[j][i] = draw.randint(1, 3)

        def cost(side, weights=weights, edges=edges):
            wrong = sum(abs(w) for w, s in zip(weights, side, strict=True) if (w > 0) != s and w)
            return wrong + sum(w for i, e in enumerate(edges) for j, w in e.items() if j < i and side[i] != side[j])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(minimum_cut(weights, edges)) == pytest.approx(best)


def test_toxicity_learns_pairs_and_ignores_length(spark):
    # Made up for the test: a term counts as toxic only beside a second one.
    draw = random.Random(4)
    fill = ["".join(draw.choice("abcdefg") for _ in range(7)) for _ in range(300)]
    rows = []
    for i in range(1200):
        pair = [["zorpig"], ["mukkel"], ["zorpig", "mukkel"], []][i % 4]
        words = [*pair, *draw.choices(fill, k=draw.randint(3, 60))]
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(len(pair) == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.filter("doc_id < 900").select("doc_id", "toxic"), "doc_id", "text", "toxic")
    tested = score_toxicity(table.filter("doc_id >= 900"), model, "text").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in tested]) > 0.97


def test_toxicity_without_labels_scores_all_alike(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, 0), (None, "", 7)], "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), "doc_id", "text", "toxic")
    scores = [r.score for r in score_toxicity(table, model, "text").collect()]
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.5
    assert score_toxicity(table.limit(0), model, "text").count() == 0


def test_every_notice_is_found_in_place(spark):
    rows = [(i, f"Ünder ägree, {'word ' * i}\n{text}\nmore words.", text) for i, (_, text) in enumerate(NOTICES)]
    rows += [(900, None, ""), (901, "", ""), (902, "licensed under nothing, version 2.0 of the licence", "")]
    rows += [(910, "x " * 50_000 + "Released under the MIT\n  License!", ""), (910, "Released under the MIT License " * 3, "")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string, start string"), "doc_id", "text").collect()
    texts = {i: t for i, t, _ in rows}
    for i, (licence, text) in enumerate(NOTICES):
        assert any(r.licence == licence and text.startswith(texts[i][r.start : r.end]) for r in found if r.doc_id == i), licence
    assert not [r for r in found if 900 <= r.doc_id < 910]
    assert [r.licence for r in found if r.doc_id == 910] == ["MIT"] * 4


def test_common_licence_lines_give_one_row_each(spark):
    # Made up for the test: licence lines as files and pages carry them.
    lines = {
        "All rights reserved.": "All-Rights-Reserved",
        "Copyright (c) 2019 Somebody. All Rights Reserved": "All-Rights-Reserved",
        "// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note": "GPL-2.0-only WITH Linux-syscall-note",
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)": "(MIT OR Apache-2.0)",
        "Released under the MIT License.": "MIT",
        "This package is distributed under the ISC license.": "ISC",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as"
        " published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "LGPL-2.1-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "AGPL-3.0-or-later",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the"
        " above copyright notice and this permission notice appear in all copies.": "ISC",
    }
    rows = [(i, f"Some words before.\n{line}\nSome words after.") for i, line in enumerate(lines)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(lines.values()))


def test_full_licence_texts_are_found_at_their_place(spark):
    texts = full_texts()
    before, after = "Some words before.\n\n", "\n\nOther words follow here."
    # In the third copy one word in 45 is another one.
    changed = [" ".join("other" if k % 45 == 9 else w for k, w in enumerate(t.split())) for _, t in texts]
    rows = [(3 * i + k, before + t + after) for i, (_, text) in enumerate(texts) for k, t in enumerate((text, text.upper(), changed[i]))]
    rows.append((1000, before + texts[0][1] + after * 3 + texts[-1][1]))
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    whole = {r.doc_id: r for r in found if r.doc_id < 1000}
    assert len(whole) == sum(r.doc_id < 1000 for r in found) == 3 * len(texts)
    for i, (licence, text) in enumerate(texts):
        assert [whole[3 * i + k].licence for k in range(3)] == [licence] * 3
        r = whole[3 * i]
        assert r.contained == 1 and text.strip().startswith(rows[3 * i][1][r.start : r.end]) and r.end - r.start > len(text.strip()) - 3
    assert sorted(r.licence for r in found if r.doc_id == 1000) == sorted((texts[0][0], texts[-1][0]))


def test_windows_equal_containment_at_every_place():
    """Every window that holds enough of a template, counted one by one."""
    draw = np.random.default_rng(5)
    templates = Templates.of([("a", "w1 w2 w3 w4 w1 w2 w3 w9"), ("b", " ".join(f"w{k}" for k in range(12))), ("c", "w5 w6 w7"), ("d", "w2 w3 w4 w5 w6 w7 w8 w9")])
    for length in (1, 3, 9, 40, 400):
        for _ in range(20):
            text = draw.choice(templates.known, length)
            for _ in range(length // 12):
                copied = templates.triples[draw.integers(4)]
                at = draw.integers(length)
                text[at : at + len(copied)] = copied[: length - at]
            for group in templates.groups:
                dense = set()
                hits = np.flatnonzero(np.isin(text, group.known))
                for first, last in _dense_starts(hits, group, length):
                    dense |= set(range(first, last + 1))
                size = min(group.width, length)
                for i in group.members:
                    exact = [np.isin(templates.triples[i], text[s : s + size]).mean() for s in range(length - size + 1)]
                    assert np.allclose(_shares(templates.triples[i], text, size), exact)
                    assert {s for s, share in enumerate(exact) if share >= CONTAINED} <= dense


def test_pieces_equal_the_model_and_round_trip(spark, sf_small):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").limit(60).collect()]
    texts += ["", " ", "  a   b ", "日本語 and हिन्दी 🎉", "\t\tx\n\n    return", "a" * 90, "<s> </s>", "the" * 40]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "ids2 long, text string")
    got = decode_pieces(encode_pieces(table, "ids2", "text", model), "ids", model).collect()
    assert [r.ids for r in got] == [*map(library.encode, texts), []]
    assert [r.decoded for r in got] == [*texts, ""]


def test_unigram_path_has_the_highest_score():
    pieces = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), unigram=True)

    def best(text):
        known = [pieces.scores.get(text, pieces.lowest if len(text) == 1 else -np.inf)]
        return max(known + [best(text[:i]) + pieces.scores.get(text[i:], pieces.lowest if i == len(text) - 1 else -np.inf) for i in range(1, len(text))])

    for word in ("▁the", "▁nation", "▁x日y", "ionally"):
        path = pieces.best_path(word)
        assert "".join(path) == word
        assert sum(pieces.scores.get(p, pieces.lowest) for p in path) == pytest.approx(best(word))
