"""Near-duplicate classes against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest

from ledgerview.llm import near_duplicates as module
from ledgerview.llm.near_duplicates import confirmed_links, near_duplicates

SCHEMA = "doc_id bigint, text string, key string, component int"


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    low = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return sorted((i, len(s), low[i]) for i, s in sets.items())


def made_up_texts(seed):
    """Random texts, edited copies at all distances, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "One"), (5, "one"), (6, "one two"), (-7, "É é"), (8, "é é")]
    for g in range(25):
        base = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 12)):
            text = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            rows.append((rng.randrange(10**12), " ".join(text).upper() if rng.random() < 0.2 else " ".join(text)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width, percent, node_rows, group_rows", [(3, 85, 5000, 2000), (5, 80, 6, 4)])
def test_equals_comparing_all_pairs(spark, width, percent, node_rows, group_rows):
    rows = made_up_texts(width)
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in [*rows, rows[9]]] + [(None, "one", "x", 0)], SCHEMA)
    got = near_duplicates(df, width=width, percent=percent, node_rows=node_rows, group_rows=group_rows)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(set(map(tuple, got.collect()))) == brute_force(rows, width, percent)


def test_loosely_similar_group_is_compared_in_bounded_blocks(spark, monkeypatch):
    """Made-up pages of one template with few true copies: every task gets about two blocks, and all copies are found."""
    rng = random.Random(3)
    template = " ".join(f"t{i}" for i in range(60))
    pages = [f"{template} " + " ".join(str(rng.random()) for _ in range(40)) for _ in range(390)]
    rows = list(enumerate([*pages, *(p + " end" for p in pages[:10])]))
    confirm_links = module.confirm_links

    def bounded(width, percent):
        confirm = confirm_links(width, percent)

        def checked(group):
            assert len(group) <= 80, f"{len(group)} documents in one task"
            return confirm(group)

        return checked

    monkeypatch.setattr(module, "confirm_links", bounded)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    module.checkpoint_root(spark)
    groups = documents.selectExpr("doc_id id", "0L component")
    links = {tuple(sorted(r)) for r in confirmed_links(documents, groups, 5, 80, 20).collect()}
    assert links == {(i, 390 + i) for i in range(10)}


@pytest.mark.parametrize("levels", [1, 3, 5])
def test_similar_pairs_meet_after_any_number_of_levels(levels):
    """Made-up signatures of pairs that agree in 80 percent: some node of the last level holds both."""
    rng, pairs = np.random.default_rng(5), 4000
    first, other = rng.integers(0, 256, (2, pairs, module.ENTRIES), dtype=np.uint8)
    second = np.where(rng.random(first.shape) < 0.8, first, other)
    nodes = pd.DataFrame({"doc_id": range(2 * pairs), "signature": [s.tobytes() for s in np.concatenate([first, second])]})
    nodes = nodes.assign(done=0, due=module.trees_due(12, levels))
    for level in range(levels):
        nodes = pd.concat(module.branch(0.8, roots=level == 0)(iter([nodes])))
        nodes["pair"] = nodes["doc_id"] % pairs
        nodes = nodes.drop_duplicates(["node", "doc_id"])
        nodes = nodes[nodes.duplicated(["node", "pair"], keep=False)]
    assert pairs - nodes["pair"].nunique() <= 1


@pytest.mark.parametrize("levels", [2, 3])
def test_similar_pairs_meet_when_levels_are_passed_in_a_row(levels):
    """Made-up signatures of pairs that agree in 80 percent: nearly all pairs share a node."""
    rng, pairs = np.random.default_rng(9), 4000
    first, other = rng.integers(0, 256, (2, pairs, module.ENTRIES), dtype=np.uint8)
    second = np.where(rng.random(first.shape) < 0.8, first, other)
    rows = pd.DataFrame({"doc_id": range(2 * pairs), "signature": [s.tobytes() for s in np.concatenate([first, second])]})
    nodes = pd.concat(module.plant(0.8, levels)(iter([rows.assign(done=0, due=module.trees_due(12, levels))])))
    nodes["pair"] = nodes["doc_id"] % pairs
    assert pairs - nodes[nodes.duplicated(["node", "pair"])]["pair"].nunique() <= 1


def test_nodes_stay_small_as_documents_grow():
    """Made-up signatures: unlike documents meet few others before they are compared, however many there are."""
    assert [module.levels_due(n) for n in (0, 100_000, 3_000_000, 10**9)] == [1, 1, 2, 3]
    rng, n = np.random.default_rng(7), 200_000
    marks = rng.integers(0, 256, (n, module.ENTRIES), dtype=np.uint8)
    batch = pd.DataFrame({"doc_id": range(n), "signature": [s.tobytes() for s in marks], "done": 0, "due": 2})
    nodes = pd.concat(module.plant(0.85, module.levels_due(n))(iter([batch])))
    assert nodes.groupby("node").size().max() < 50


def test_links_of_small_nodes_join_all_similar_documents():
    """Made-up signatures in nodes of different sizes: the links connect exactly what similar pairs connect."""
    rng = np.random.default_rng(11)
    marks = rng.integers(0, 3, (90, module.ENTRIES), dtype=np.uint8)
    marks[1::3] = np.where(rng.random(marks[1::3].shape) < 0.2, 9, marks[::3])
    marks[40:48] = marks[40]
    end = np.repeat([1, 3, 30, 90], [1, 2, 27, 60])
    pairs = [(a, b) for a in range(90) for b in range(a + 1, end[a]) if (marks[a] == marks[b]).mean() >= 0.65]
    found = module.small_node_links(np.arange(90), marks, end, 0.65)
    assert len(pairs) > len(found) and set(found) <= set(pairs)
    assert len(module.joining(found + pairs)) == len(found) == len(module.joining(pairs))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
