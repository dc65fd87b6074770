"""Piece ids against the library's own, for whole texts."""

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerline.llm import piece_ids
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=piece_ids.read_model())


TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b", "  two  and   three    ", "\n", " \n ", "line\nnext\tline", "▁", "a▁b ▁", "it's 100% fine",
    "é 😀 ｆｕｌｌ ﬁ", "漢字かな交じり文 です", "\x00 null", "x" * 5000, "<s> </s> <unk> <0x0A>",
]


@pytest.mark.parametrize("table_words", [0, 30, 200_000])
def test_ids_equal_those_of_the_whole_text(spark, documents, library, monkeypatch, table_words):
    monkeypatch.setattr(piece_ids.word_table, "__defaults__", ("text", table_words))
    texts = TEXTS + [prose(k, 50 * k) for k in range(1, 9)]
    docs = piece_ids.encode_texts(documents([(i, t, "a") for i, t in enumerate(texts)]))
    got = {r.doc_id: r for r in piece_ids.decode_ids(docs).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[i].ids == ids, text
        assert got[i].decoded == library.decode(ids)


def test_odd_and_empty_tables(odd, documents, library):
    rows = piece_ids.encode_texts(odd, end=False).collect()
    assert len(rows) == odd.count()
    assert all(r.ids == library.encode(r.text or "") and r.copies == "x" for r in rows)
    assert piece_ids.decode_ids(piece_ids.encode_texts(documents([]))).count() == 0


def test_table_holds_the_frequent_words_only(documents):
    docs = documents([(i, "of of and rare%d %s" % (i, "the " * 9), "a") for i in range(8)])
    table = piece_ids.word_table(docs, piece_ids.read_model(), size=2).collect()
    assert sorted(r.chunk for r in table) == [" of", " the"]
