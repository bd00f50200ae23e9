"""Piece ids against the model's own library, and round trips."""

import os
import sys

from conftest import data_dir
from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor

from stayfunnel.llm import piece_coding
from stayfunnel.llm.common import WordCache

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
OWN = SentencePieceProcessor(model_file=MODEL)
TEXTS = ["Hello  world", "", " \n\t x", "été ☃ 漢字 \x00", "the theme then there therefore " * 9, "a" * 300, "x,y.z!!  $$$ ", "\n\n a", "  "]


def test_ids_equal_the_library_and_decode_back(spark):
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate([*TEXTS, None])], "doc_id int, text string, piece_ids string")
    rows = piece_coding.decode_pieces(piece_coding.encode_pieces(docs, MODEL), MODEL).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.piece_ids == OWN.encode(r.text or "") and r.decoded == (r.text or "")
    assert piece_coding.encode_pieces(docs.limit(0), MODEL).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("thean isé\n.", max_size=25), max_size=5))
def test_random_words(texts):
    coder = piece_coding._coder(MODEL)
    coder.known = WordCache(coder.encode_words, 9)  # small enough to forget words all the time
    assert [list(memoryview(i).cast("i")) if i else [] for i in coder.encode(texts)] == OWN.encode(texts)


def test_remembered_words_take_little_memory():
    coder = piece_coding.PieceCoder(MODEL)
    for start in range(0, 600_000, 100_000):
        # made up for the test: words that all differ
        coder.encode([" ".join(f"w{i}" for i in range(start, start + 100_000))])
    assert sum(sys.getsizeof(x) for words in (coder.known.young, coder.known.old) for item in words.items() for x in item) < 60e6


def test_a_very_long_word(spark):
    # made up for the test: a text without a single space
    word = "".join(chr(97 + i * i % 23) for i in range(300_000))
    docs = spark.createDataFrame([(1, word)], "doc_id int, text string")
    row = piece_coding.decode_pieces(piece_coding.encode_pieces(docs, MODEL), MODEL).first()
    assert row.decoded == word and len(row.piece_ids) > 10_000


def test_job_decodes_every_document(spark):
    rows = piece_coding.document_pieces_job(spark, data_dir("sf0.001"), MODEL).collect()
    assert rows and all(r.decodes_back for r in rows)
