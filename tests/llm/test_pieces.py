"""Encoding against the tokenizer library, and the round trip to text."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from ledgerview.llm.pieces import decode_ids, encode_documents, encode_texts, encode_words, read_vocabulary


def made_up_texts():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["the", "er", "in", "a", "é", "ß", "日", "😀", "Q", "!!", "0", "\x00"]) for _ in range(rng.randint(1, 9)))
    texts = [rng.choice([" ", "", "\n"]).join(word() + rng.choice(["", " ", "  "]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return [*texts, "", " ", "   ", "a" * 3000, " " * 1000, "international" * 100, "tokenization of <s> text </s> <0x0A>", "�\U0010ffff"]


def test_equals_library():
    vocabulary = read_vocabulary()
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = made_up_texts()
    for text, ids in zip(texts, encode_texts(texts, vocabulary, {}, batch=500)):
        assert ids.tolist() == library.encode(text), text
        assert decode_ids(ids, vocabulary) == text
    assert encode_words(["▁international"], vocabulary) == encode_words(["▁international"], vocabulary, long=1)


def test_words_end_where_no_piece_goes_on():
    vocabulary, known = read_vocabulary(), {}
    encode_texts(["made up, made.\nup", "made$ up!\nmade"], vocabulary, known)
    assert {" made", "made", " up", "up", ","} <= known.keys()
    assert not any("made" in word and word.strip() != "made" for word in known)


def test_documents(spark):
    rows = [(1, "Some text.", "x"), (1, "Some text.", "x"), (2, None, "x"), (None, "", "x"), (3, "x▁y", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = {r["doc_id"]: r for r in encode_documents(df, read_vocabulary(), held_words=1).collect()}
    assert got[1]["decoded"] == "Some text." and got[1]["n_ids"] == len(got[1]["ids"]) > 1
    assert got[2]["ids"] == got[None]["ids"] == [] and got[2]["decoded"] == ""
    assert got[3]["decoded"] == "x y"
    assert encode_documents(df.limit(0), read_vocabulary()).count() == 0
