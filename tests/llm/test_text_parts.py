"""Encoding a text in remembered parts gives the ids of the whole text."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobmart.llm.chat_format import canonical_turns
from jobmart.llm.main_text import extract_main_text
from jobmart.llm.packing import _encoder, pack_documents
from jobmart.llm.pieces import Pieces

#: Letters, marks, digits, accents that join the letter before them, and white space.
CHARACTERS = "aZé'’sStTreRE.!?1²½ \n\t|µªºжΣ你̧́̌İ_-÷×​"


@pytest.fixture(scope="module")
def texts():
    """Made-up strings that put every kind of character beside every other."""
    draw = random.Random(5)
    mixed = ["".join(draw.choices(CHARACTERS, k=draw.randint(1, 40))) for _ in range(5000)]
    return ["", " \n ", "|", "don't I'LL x's!! 's'dx", "J̌. é! x²!", "<|endoftext|> a|b||c", "1a2b3c a1'", *mixed]


def test_packing_ids_equal_the_tokenizer(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, encode = Tokenizer.from_file(path), _encoder(path)
    for text in texts:
        assert encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_piece_ids_equal_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole, pieces = SentencePieceProcessor(model_file=path), Pieces(path)
    for text in texts:
        assert pieces.encode(text) == np.array(whole.encode(text), "<i4").tobytes(), ascii(text)


def test_mixed_chat_tables_keep_every_conversation(spark):
    # Chats made up for the test: each row fills the fields of another layout, the last ones only some or none.
    rows = [
        (1, [("user", "a"), ("assistant", "b")], None, None),
        (2, None, "c", "d"),
        (3, [], "e", "f"),
        (4, None, "g", None),
        (5, None, None, None),
    ]
    chats = spark.createDataFrame(rows, "id int, messages array<struct<role:string,content:string>>, prompt string, completion string")
    found = {r["id"]: [t["text"] for t in r["turns"]] for r in canonical_turns(chats, "id").collect()}
    assert found == {1: ["a", "b"], 2: ["c", "d"], 3: ["e", "f"], 4: ["g", None], 5: []}


def test_special_tokens_inside_texts_have_the_tokenizers_own_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|endoftext|> b", "<|startoftext|>", "x<|ENDOFTEXT|>y", "a <|end b", "plain"]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text", path, capacity=64)
    plain = Tokenizer.from_file(path)
    expected = {i: [*plain.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    crc = {i: zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)) for i, ids in expected.items()}
    assert {r["id"]: r["ids_crc32"] for r in packed.collect()} == crc


PROSE = "The council has set out how it will spend the money over the next five years, and residents had their say at three meetings. "


@pytest.mark.parametrize("name", ["menu-planning", "social-policy-article", "share-prices", "advertising-history", "cookie-recipes", "notice-period"])
def test_names_that_only_hold_a_boilerplate_word_keep_their_text(spark, name):
    pages = [(1, f'<body><article><h1>Title</h1><p>{PROSE}</p><section id="{name}"><p>{PROSE * 2}</p></section></article></body>')]
    pages += [(2, f'<body><div class="{name}"><h1>Title</h1><p>{PROSE * 2}</p></div><div class="site-menu-list"><p>Buy now.</p></div></body>')]
    found = {r["id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "id int, html string"), "html", keep=["id"]).collect()}
    assert found == {1: f"Title\n{PROSE.strip()}\n{(PROSE * 2).strip()}", 2: f"Title\n{(PROSE * 2).strip()}"}
