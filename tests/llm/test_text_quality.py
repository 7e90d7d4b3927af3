"""Quality classifier: held-out accuracy without bad labels. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from ledgerview.llm.text_quality import good_share, score_quality, styles, train_quality

DOCS = "doc_id bigint, text string, score string"


def made_up_corpus(n, share=0.8):
    """Prose, and texts that shout, repeat a word or are full of signs."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(20, 200))]
        if good := rng.random() < share:
            text = " ".join(words).capitalize() + "."
        else:
            text = rng.choice([" ".join(words).upper() + "!!!", " ".join([words[0]] * len(words)), "$% ".join(words)])
        rows.append((i, text, good))
    return rows


def test_held_out_accuracy_and_share(spark):
    rows = made_up_corpus(3000)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], DOCS)
    trusted = spark.createDataFrame([(i, "x") for i, _, good in rows if good and i % 3 == 0], "doc_id bigint, text string")
    model = train_quality(docs, trusted)
    assert abs(model.prior - 0.8) < 0.05
    got = {r["doc_id"]: r["predicted"] for r in score_quality(docs, model).collect()}
    held = [(got[i], good) for i, _, good in rows if i % 3]
    assert sum(p == good for p, good in held) > 0.97 * len(held)
    assert sum(p == 0 for p, good in held if not good) > 0.9 * sum(not good for _, good in held)


def test_odd_rows(spark):
    rows = [(None, None, "x"), (1, None, "x"), (1, "", "x"), (2, " \n", "x"), (3, "y" * 300_000, "x"), (4, "End.", "x"), (4, "End.", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    model = train_quality(docs, docs.where("doc_id in (1, 4)"))
    scores = [(r["doc_id"], r["score"]) for r in score_quality(docs, model).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for _, s in scores) and len({s for i, s in scores if i == 1}) == 1
    nothing = train_quality(docs.limit(0), docs)
    assert {r["score"] for r in score_quality(docs, nothing).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


def test_share_and_styles():
    rng = np.random.default_rng(1)
    good = rng.normal(2, 1, 8000)
    mixed = np.concatenate((rng.normal(2, 1, 5600), rng.normal(-4, 1, 2400)))
    assert abs(good_share(good, mixed) - 0.7) < 0.03
    found = styles([b"", b"AA aa 1", b"a b\n"])
    assert not found[0].any() and found[1][1] == 2 / 7 and found[2][6] == 1 / 4
