"""Repair of turn order against trying all edits. All chats are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from ledgerview.llm import chat_structure
from ledgerview.llm.chat_structure import repair_report, repair_structure

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, part int"


def brute_force(messages):
    """Try every edit of every message and every empty message between them."""
    faults, seen = [], set()
    for role, text in messages:
        body = text.rstrip(" \t\n\r\v\f")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    ways = []
    for (role, text), fault in zip(messages, faults):
        extra = 3 * (fault == "truncated")
        own = [(4, "D", None)]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", (role, text)), *((3 + extra, "R", (r, text)) for r in ("user", "assistant"))]
        ways.append(own)
    gap = [[]] + [[r] for r in ("user", "assistant")] + [["user", "assistant"], ["assistant", "user"]]
    best = None
    for inserts in itertools.product(gap, repeat=len(messages) + 1):
        if sum(map(len, inserts)) > 3:
            continue
        for edits in itertools.product(*ways):
            cost = 3 * sum(map(len, inserts)) + sum(e[0] for e in edits)
            if best and cost > best[0]:
                continue
            audit, out = "", []
            for put, edit in itertools.zip_longest(inserts, edits):
                audit += "I" * len(put)
                out += [(r, "") for r in put]
                if edit:
                    audit += edit[1]
                    out += [edit[2]] if edit[2] else []
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, "\n".join(f"{r}:{t}" for r, t in out))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(messages))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest())


def reports(df):
    return {r["conv_id"]: tuple(r)[1:] for r in repair_report(repair_structure(df)).collect()}


@pytest.mark.parametrize("block", [100, 2])
def test_equals_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(chat_structure, "BLOCK", block)
    rng = random.Random(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", " ", "System"], ["Hi.", "So", "Why?", " ", "", "No! \n", "and.x"]
    chats = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for i in range(150)}
    rows = [(c, t, role, text, "x", 1) for c, chat in chats.items() for t, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    got = reports(spark.createDataFrame(rows, SCHEMA))
    assert {c: row[1:] for c, row in got.items()} == {c: brute_force(chat) for c, chat in chats.items()}
    assert all(row[0] == 0 for row in got.values())


def test_long_chat_over_many_tasks(spark):
    rng = random.Random(11)
    chat = [(rng.choice(["user", "assistant", "system"]), f"{t}{rng.choice(['.', ''])}") for t in range(900)]
    chat[500:510] = [("user", "again.")] * 10
    df = spark.createDataFrame([(7, t + 5 * (t > 300), role, text, "x", 1) for t, (role, text) in enumerate(chat)], SCHEMA)
    one = tuple(repair_report(repair_structure(df.coalesce(1))).collect()[0])
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert tuple(repair_report(repair_structure(df)).collect()[0]) == one
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one[1] == 5 and one[3] == 9
    # The whole chat as one long number gives the same audit.
    rows = [(0, 7, t, role, text, (role, text) in chat[:t]) for t, (role, text) in enumerate(chat)]
    steps = [*chat_structure.steps_of(rows, chat_structure.faults(rows)), chat_structure.END]
    value = chat_structure.smallest(steps, chat_structure.START)[chat_structure.DONE]
    digits = [value >> 3 * i & 7 for i in range(2 * len(steps))][::-1]
    assert one[6:8] == (value >> 6 * len(steps), "".join("DIKR"[d - 1] for d in digits if d))


def test_odd_rows(spark):
    rows = [(None, None, None, None, "x", 1), (None, 3, "user", "Hi.", "x", 1), (None, 3, "user", "Hi.", "x", 1), (-1, None, "user", "Hi.", "x", 1)]
    rows += [(2, 9, "assistant", "x" * 100_000 + ".", "x", 1), (2, 4, "user", "y.", "x", 1)]
    got = reports(spark.createDataFrame(rows, SCHEMA))
    assert got[None][:7] == (0, 1, 1, 0, 2, 11, "DKDI")
    assert got[-1][:7] == (0, 0, 0, 0, 0, 3, "KI")
    assert got[2][:7] == (4, 0, 0, 0, 0, 0, "KK")
    assert reports(spark.createDataFrame([], SCHEMA)) == {}
