"""Fingerprints: neighbours by id, merging, and estimates against exact shares."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerview.llm.fingerprints import containment, decode, edited, encode, fingerprint_documents, likeness, merge, sketches

SCHEMA = "doc_id bigint, text string, run int"


def made_up_text(rng, n):
    return " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))


@pytest.mark.parametrize("runs", [1, 4, 50])
def test_neighbours(spark, runs):
    rng = random.Random(3)
    rows = [(rng.randrange(10**15), made_up_text(rng, rng.randint(0, 60)) or None) for _ in range(80)] + [(-5, "é à ü"), (7, "")]
    got = {r["doc_id"]: r for r in fingerprint_documents(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), runs).collect()}
    assert len(got) == len(rows)
    rows.sort(reverse=True)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        changed = edited(text or "", following or "")
        own, other, after = sketches([text, changed, following])
        r = got[i]
        assert r["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert (r["n_chars"], r["fingerprint"], r["edited_fingerprint"]) == (len(text or ""), encode(own), encode(other))
        assert (r["near_edited"], r["near_next"]) == (likeness(own, other), likeness(own, after))


def test_odd_rows(spark):
    one = fingerprint_documents(spark.createDataFrame([(1, "abcd", 0)], SCHEMA), 4).collect()
    assert [r["edited_sha256"] for r in one] == [hashlib.sha256(b"abab").hexdigest()]
    rows = [(1, "a", 0), (1, "a", 0), (None, "b", 0), (None, None, 0)]
    assert fingerprint_documents(spark.createDataFrame(rows, SCHEMA), 3).count() == 4
    assert fingerprint_documents(spark.createDataFrame([], SCHEMA), 3).count() == 0


def test_estimates_and_merging():
    rng = random.Random(5)
    a, b = made_up_text(rng, 4000), made_up_text(rng, 36_000)
    part, whole, rest = sketches([a, f"{a} {b}", b])
    assert containment(part, whole) > 0.98
    assert likeness(part, whole) == pytest.approx(0.1, abs=0.02)
    assert len(np.setdiff1d(whole, merge(part, rest))) <= 4  # only shingles across the seam are new
    assert (decode(encode(part)) == part).all()
