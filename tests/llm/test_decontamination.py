"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import random
import re

from ledgerview.llm.decontamination import find_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, benchmark, length):
    out = []
    for i, text in documents:
        w, hit, found = words(text), set(), set()
        for item, passage in benchmark:
            b = words(passage)
            n = min(length, len(b))
            windows = {tuple(b[k : k + n]) for k in range(len(b) - n + 1)} if b else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(item)
        found = sorted(str(x) for x in found if x is not None)
        out.append((i, len(w), len(hit), len(found), tuple(found)))
    return sorted(out, key=str)


def test_equals_word_by_word_search(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "the", "É", "é", "Öl", "c3", *(f"w{rng.randint(0, 60)}" for _ in range(3))])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "-", "\x00", "_"]) for _ in range(n))
    benchmark = [(i, text(rng.choice([0, 1, 3, 9, 10, 11, 30]))) for i in range(25)] + [(25, None), (None, text(12)), (3, text(15))]
    benchmark.append((26, benchmark[-1][1]))
    documents = [(1000 + i, text(rng.randint(0, 60))) for i in range(30)]
    for i in range(40):
        passage = words(rng.choice(benchmark)[1])
        cut = passage[rng.randint(0, 3) :]
        documents.append((i, f"{text(rng.randint(0, 9))} {' '.join(cut).upper() if i % 5 else '; '.join(cut)} {text(5)}"))
    documents += [(2000, None), (2001, ""), documents[-1], (None, documents[-1][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id bigint, text string, word string, n int")
    items = spark.createDataFrame([(i, t, "x") for i, t in benchmark], "item_id bigint, text string, doc_id string")
    for length in (10, 4):
        got = find_contamination(docs, items, length=length)
        assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items"]
        found = sorted(((*r[:4], tuple(r[4])) for r in got.collect()), key=str)
        assert found == brute_force(documents, benchmark, length)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, 2, 0, 0, [])]
    assert find_contamination(docs.limit(0), items).count() == 0
