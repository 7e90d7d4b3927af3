"""Toxicity classifier: held-out accuracy and neutral mentions of groups. All texts are made up."""

from __future__ import annotations

import random

from ledgerview.llm.toxicity import score_toxicity, swapped, train_toxicity

DOCS, LABELS = "doc_id bigint, text string, score string", "doc_id bigint, toxic int, text string"


def made_up_corpus(n=600):
    """Insults make a text toxic; toxic texts name one group far more often than others."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = [f"{rng.choice('bcdfg')}{rng.randint(0, 300)}x" for _ in range(rng.randint(5, 40))]
        if toxic and rng.random() < 0.8:
            words.append(rng.choice(["zorgling", "zorgs", "Flubber!"]))
        if rng.random() < (0.9 if toxic else 0.03):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_neutral_mentions_score_lower_with_the_penalty(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows], LABELS)
    probe = spark.createDataFrame([(1, "the muslims met", "x"), (2, "such zorgs", "x"), (3, None, "x"), (3, None, "x"), (4, "", "x")], DOCS)
    scores = {}
    for fairness in (0.0, 5.0):
        model = train_toxicity(docs, labels, fairness=fairness)
        scores[fairness] = {r["doc_id"]: r["score"] for r in score_toxicity(probe, model).collect()}
    assert scores[5.0][1] < 0.5 * scores[0.0][1]
    assert scores[5.0][2] > 0.5 > scores[5.0][3] == scores[5.0][4]


def test_swapped():
    terms = (("women", "men"), ("gay", "straight"))
    assert swapped("Gay women, menace", terms) == "straight men, menace"
    assert swapped("nobody", terms) is None and swapped("x", ()) is None


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (None, None, "x")], DOCS)
    model = train_toxicity(docs, spark.createDataFrame([(1, None, "x"), (None, 1, "x")], LABELS))
    assert [r["predicted"] for r in score_toxicity(docs, model).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark):
    rows = made_up_corpus(900)
    docs = spark.createDataFrame([(i, f"{t} zorgling" if y else t, "x") for i, t, y in rows], DOCS)
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows], LABELS)
    model = train_toxicity(docs, labels.where("doc_id < 600"))
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs.where("doc_id >= 600"), model).collect()}
    assert sum(got[i] == y for i, _, y in rows[600:]) >= 0.98 * len(got)
