"""Role repair against trying all roles, over any split of the rows. All chats are made up."""

from __future__ import annotations

import itertools
import random

import pytest

from ledgerview.llm.chat_roles import COSTS, END_COSTS, ROLES, START, repair_chats, settle

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string"


def cost(codes, roles):
    total, state = 0.0, START
    for code, role in zip(codes, roles):
        total += COSTS[code, state, role]
        state = role
    return total + END_COSTS[state]


def test_lowest_cost():
    rng = random.Random(1)
    for _ in range(60):
        codes = [rng.randrange(5) for _ in range(rng.randint(1, 5))]
        best = min(cost(codes, roles) for roles in itertools.product(range(4), repeat=len(codes)))
        assert cost(codes, settle(codes, START, None)) == best


def text_of(rows):
    return {c: "".join(r["rendered"] for r in g) for c, g in itertools.groupby(rows, key=lambda r: r["conv_id"])}


def legal(text):
    turns = [t.split("\n")[0] for t in text.split("<|im_start|>")[1:]]
    pairs = {("system", "user"), ("user", "assistant"), ("assistant", "user"), ("assistant", "tool"), ("tool", "assistant")}
    return turns[0] in ("system", "user") and turns[-1] == "assistant" and set(itertools.pairwise(turns)) <= pairs


@pytest.mark.parametrize("parts", [1, 7])
def test_every_chat_becomes_legal(spark, parts):
    rng = random.Random(4)
    names = [*ROLES, "User", " human ", "gpt", None, "narrator"]
    rows = [(1, 0, "user", "Hi <|im_end|>", "x"), (1, 1, "assistant", "Hello", "x"), (2, 0, "user", "a", "x"), (2, 1, "user", "b", "x")]
    rows += [(3, t, rng.choice(names), f"m{t}", "x") for t in range(300)]  # spread over all tasks
    rows += [(c, rng.choice([None, 0, 1, 2, 3]), rng.choice(names), rng.choice(["", None, "t"]), "x") for c in [None, *range(4, 40)] for _ in range(3)]
    rows += rows[-5:]
    got = repair_chats(spark.createDataFrame(rows, SCHEMA), parts).orderBy("conv_id", "position").collect()
    texts = text_of(got)
    assert texts[1] == "<|im_start|>user\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert texts[2] == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert set(texts) == {r[0] for r in rows} and all(map(legal, texts.values()))
    assert sum(r["action"] != "insert" for r in got) == len(rows)
    assert [r["turn"] for r in got if r["conv_id"] == 3 and r["action"] != "insert"] == list(range(300))


def test_split_changes_nothing(spark):
    rng = random.Random(9)
    rows = [(7, t, rng.choice([*ROLES, None]), str(t), "x") for t in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    one, many = (text_of(repair_chats(df, n).orderBy("position").collect())[7] for n in (1, 9))
    count = lambda text: (text.count("<|im_start|>"), legal(text))
    assert count(one) == count(many)


def test_no_id_is_not_minus_one(spark):
    rows = [(None, 0, "user", "a", "x"), (-1, 0, "user", "b", "x"), (None, 1, "assistant", "c", "x")]
    texts = text_of(repair_chats(spark.createDataFrame(rows, SCHEMA), 1).orderBy("conv_id", "position").collect())
    assert "b" not in texts[None] and texts[-1].startswith("<|im_start|>user\nb")


def test_empty_table(spark):
    assert repair_chats(spark.createDataFrame([], SCHEMA), 3).count() == 0
