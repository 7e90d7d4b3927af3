"""Token alignment against whole texts encoded by the two libraries. All texts are made up."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerview.llm.token_alignment import PRINTABLE, align_tokens, link_strength, read_tokenizers

SCHEMA = "doc_id bigint, text string, groups string, n_best int"


def texts():
    rng = random.Random(5)
    parts = ["the", "Ending", "naïve", "日本語", "\U0001f9ff", "x=1;", "don't", "1234", "\n", "\t", " ", "   ", "\r\n", ".\r", "　", "\xa0", "\x1c", "\x85", "!!!", "€", "</s>", "<|endoftext|>", "\x00"]
    out = [None, "", " ", "a", " a", "a ", "  two  spaces  ", "U+2581 ▁ is a space", "<0x41>", "x" * 3000, "the end", "the end"]
    return out + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]


def expected(rows):
    """Encode each text as a whole and compare the ends of its tokens byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    others = iter(range(0x100, 0x200))
    letters = {(chr(b) if b in PRINTABLE else chr(next(others))): b for b in range(256)}
    out, links = {}, {}
    for i, text in enumerate(rows):
        whole = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t in b for p in [second.id_to_piece(t)]]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a, b, a_bytes, b_bytes = [], [], [], []
        ends = [{}, {}]
        for side, pieces in zip(ends, (a_bytes, b_bytes)):
            at = 0
            for k, piece in enumerate(pieces):
                at += len(piece)
                side[at] = k
        groups, links[i], at = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to = (ends[0][end] + 1, ends[1][end] + 1)
            groups.append(",".join(map(str, a[at[0] : to[0]])) + "|" + ",".join(map(str, b[at[1] : to[1]])))
            links[i].append((a[to[0] - 1], b[to[1] - 1]))
            at = to
        out[i] = (len(a), len(b), ";".join(groups))
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return {i: (*row, sum(counts[p] == best[p[1]] for p in links[i]), sum(counts[p] for p in links[i])) for i, row in out.items()}


def test_matches_whole_texts(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(rows)], SCHEMA)
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "aligned-test")
    align_tokens(docs, read_tokenizers()).write.mode("overwrite").parquet(path)
    want = expected(rows)
    for sizes in ({}, {"pairs_per_file": 100, "links_per_row": 3}):
        got = link_strength(spark.read.parquet(path), **sizes).collect()
        assert {r["doc_id"]: (r["n_first"], r["n_second"], r["groups"], r["n_best"], r["count_sum"]) for r in got} == want
    assert want[7][2] == "" and want[3][2]


def test_empty_table(spark):
    aligned = align_tokens(spark.createDataFrame([], SCHEMA), read_tokenizers())
    assert link_strength(aligned).count() == 0


def test_repeated_rows_count_twice(spark):
    docs = spark.createDataFrame([(None, "word", "x", 0), (None, "word", "x", 0)], SCHEMA)
    rows = link_strength(align_tokens(docs, read_tokenizers())).collect()
    assert [r["count_sum"] for r in rows] == [2, 2]


def test_known_words_take_little_memory():
    rng = random.Random(3)
    words = {"".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(20_000)}
    aligner = read_tokenizers().aligner()
    tracemalloc.start()
    aligner.texts([" ".join(words)])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held / len(words) < 300


def test_large_ids_stay_exact_when_links_are_split(spark):
    docs = spark.createDataFrame([(2**53 + 1, "one two three four five six", "x", 0)], SCHEMA)
    rows = link_strength(align_tokens(docs, read_tokenizers()), links_per_row=2).collect()
    assert [r["doc_id"] for r in rows] == [2**53 + 1]
