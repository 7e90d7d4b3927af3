"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerview.llm import repeated_spans as module
from ledgerview.llm.repeated_spans import refine_buckets, remove_repeated_spans

SCHEMA = "doc_id bigint, text string, id string, block int"


def brute_force(rows, length):
    texts = [(i if i is not None else float("inf"), (t or "").encode()) for i, t in rows]
    first: dict[bytes, float] = {}
    for i, t in texts:
        for p in range(len(t) - length + 1):
            w = t[p : p + length]
            first[w] = min(first.get(w, i), i)
    out = []
    for (i, _), (key, t) in zip(rows, texts):
        gone = np.zeros(len(t), dtype=bool)
        for p in range(len(t) - length + 1):
            if first[t[p : p + length]] < key:
                gone[p : p + length] = True
        runs = int(np.sum(gone[1:] & ~gone[:-1]) + (gone[0] if len(t) else 0))
        out.append((i, len(t), int(gone.sum()), runs, bytes(np.frombuffer(t, np.uint8)[~gone])))
    return sorted(out, key=str)


def made_up_texts(seed: int):
    """Random texts that share passages, copies, edits and periodic runs."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    rows = []
    for i in range(60):
        text = " ".join(word() for _ in range(rng.randint(0, 80)))
        kind = rng.randint(0, 6)
        if kind == 0:
            text = passage
        elif kind == 1:
            text = text + passage[rng.randint(0, 40) :] + text
        elif kind == 2 and rows:
            base = rng.choice(rows)[1] or ""
            at = rng.randint(0, len(base))
            text = base[:at] + "X" + base[at:]
        elif kind == 3:
            text = "ab" * rng.randint(10, 90)
        rows.append((i * 7 - 50, text))
    rng.shuffle(rows)
    return [*rows, (None, passage), (1000, None), (1001, ""), rows[0], (2000, "é" * 24), (2001, "é" * 25), (2002, "é" * 25)]


@pytest.mark.parametrize("frequent", [1000, 1])
def test_equals_brute_force(spark, frequent):
    rows = made_up_texts(frequent)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = remove_repeated_spans(df, block_bytes=700, frequent=frequent)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    found = sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=str)
    assert found == brute_force(rows, 50)


def test_equal_pieces_are_settled_without_their_text():
    """Of four pieces around hash 1 two are equal; the piece around hash 2 is the same everywhere."""
    docs, keys = np.array([5, 3, 9, 3, 8, 7, 7]), np.array([1, 1, 1, 1, 2, 2, 2], dtype=np.uint64)
    digests = np.array([4, 4, 6, 7, 5, 5, 5], dtype=np.uint64)
    repeated, differing = module.compare_digests(docs, keys, digests)
    assert repeated.tolist() == [True, False, False, False, True, False, False]
    assert differing.tolist() == [False, True, True, True, False, False, False]


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_are_equal_exactly_for_equal_text():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    data[1000:1200] = data[100:300]
    bucket = refine_buckets(data, 50)
    texts = [data[p : p + 50].tobytes() for p in range(len(data) - 49)]
    number = dict(zip(texts, bucket))
    assert all(number[t] == b for t, b in zip(texts, bucket))
    assert [t for t, _ in sorted(number.items(), key=lambda x: x[1])] == sorted(number)
