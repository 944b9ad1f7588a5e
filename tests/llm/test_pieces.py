"""SentencePiece encoding against the sentencepiece library."""

from __future__ import annotations

import random
from array import array

import pytest

from threadlens.llm import pieces


@pytest.fixture(scope="module")
def tokenizer():
    with open(pieces.default_model_path(), "rb") as file:
        return pieces.PieceTokenizer(file.read())


def test_agenda_gives_the_library_ids(tokenizer):
    pick = random.Random(3)
    known = [tokenizer.library.id_to_piece(i) for i in range(3, tokenizer.library.vocab_size())]
    odd = [*" \n\t▁.,aeinrstthTHE019\"'é̃́ΣİÅ中你ﬁ​\xa0　\x00<>/&;#퟿\U0001F600\r", "  ", "<s>", "<0x0A>"]
    texts = ["".join(pick.choice(odd if pick.random() < 0.6 else known) for _ in range(pick.randint(0, 12)))
             for _ in range(20_000)]
    expected = [array("I", ids).tobytes() for ids in tokenizer.library.encode(texts, num_threads=1)]
    assert tokenizer.encode(texts) == expected
    assert tokenizer.n_corrected == 0


def test_texts_come_back(spark, tokenizer):
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\r\n", "ﬁ ½ ́ \U0001F600", "a" * 5000, "word " * 50_000, "x", "x"]
    docs = spark.createDataFrame([(i, text, "ids") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    path = pieces.default_model_path()
    found = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).orderBy("doc_id").collect()
    assert [row.text for row in found] == [text or "" for text in texts]
    assert [row.ids for row in found] == [tokenizer.library.encode(text or "") for text in texts]
    assert pieces.encode_pieces(docs, path, decode=True).orderBy("doc_id").collect() == found
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0


def test_portions_keep_long_rows_whole():
    batch = pieces.pa.RecordBatch.from_pydict({"text": ["aaaa", None, "bb", "c" * 20, "", "d"]})
    parts = [part.column("text").to_pylist() for part in pieces._portions(batch, "text", 6)]
    assert parts == [["aaaa", None, "bb"], ["c" * 20], ["", "d"]]
