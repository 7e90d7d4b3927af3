"""Language model against counts by hand, and its probabilities summed over all words."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerview.llm.language_model import BEGIN, Lookup, pairs_of, score_texts, train_language_model

SCHEMA = "doc_id bigint, text string, score string"
TRAINING = ["the cat sat", "The cat ran", "a dog  sat\ton the mat", "", None, "É", "the cat sat", "the the the"]


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("shard_bytes, held_pairs", [(16 << 20, 4_000_000), (10, 3)])
def test_scores(spark, shard_bytes, held_pairs):
    training = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TRAINING)], SCHEMA)
    model = train_language_model(training, shard_bytes=shard_bytes, held_pairs=held_pairs)
    counts = Counter(w for t in TRAINING for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (n, v)
    texts = [*TRAINING, "unknown words", "the cat sat on the unknown dog"]
    rows = score_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), n)
        assert r["n_known"] == sum(w in counts for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r["score"] < 0
    by_text = {texts[r["doc_id"]]: r["score"] for r in rows}
    assert by_text["the cat sat"] > by_text["the the the"]


def test_chances_add_up_to_one(spark):
    model = train_language_model(spark.createDataFrame([(i, t, "x") for i, t in enumerate(TRAINING)], SCHEMA), shard_bytes=20)
    words = np.unique(np.concatenate([pairs_of([(t or "").encode()])[1] for t in TRAINING]))
    every = np.append(words, np.uint64(12345))  # one word stands for all unknown ones
    for before in (*every, BEGIN):
        _, chance = Lookup(model).chances(np.full(len(every), before), every)
        assert chance.min() > 0
        assert chance.sum() == pytest.approx(1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train_language_model(none)
    row = score_texts(spark.createDataFrame([(1, "a b", "x")], SCHEMA), model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
    assert score_texts(none, model).count() == 0
