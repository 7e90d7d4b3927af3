"""Near-duplicate documents by a chosen-path similarity join.

Every document has a signature of smallest shingle hashes. Starting from the root
of a random tree, a document follows a few signature entries that the path so far
selects, so similar documents are likely to reach the same node. The more documents
there are, the more levels they pass before they are compared, so nodes stay small.
Small nodes are compared exhaustively; the documents of large ones branch again. Independent trees
repeat this until hardly any similar pair is missed; documents that branch more often
go through more trees.

Nodes only propose groups. Links are then confirmed on the full shingle sets, and
documents reachable over links form one class. Documents with equal shingle sets
are merged before all this, so thousands of copies cost as much as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.components import connected_components
from ledgerview.llm.words import STEP, mix, powers, shingles, text_chunks, word_hashes
from ledgerview.session import checkpoint_root

ENTRIES = 64
FACTORS = mix(powers(ENTRIES + 1)[1:]) | np.uint64(1)
NODE = "node bigint, doc_id bigint, signature binary"
# Unlike documents spread over 256 children per level; levels are added until about so many share a node.
UNLIKE_PER_NODE = 500
# Nodes up to this size are compared many at a time.
SMALL_NODE = 128


def signature(hashes: np.ndarray) -> np.ndarray:
    """One byte of the smallest hash of a set under each of ENTRIES hash functions."""
    low = np.full(ENTRIES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 4096):
        np.minimum(low, (hashes[start : start + 4096, None] * FACTORS).min(axis=0), out=low)
    return (mix(low) >> np.uint64(56)).astype(np.uint8)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, chunk in text_chunks(texts):
        words, bounds = word_hashes(chunk)
        for a, b in zip(bounds[:-1], bounds[1:]):
            hashes = np.sort(shingles(words[a:b], width))
            yield hashes[np.concatenate((np.ones(min(len(hashes), 1), dtype=bool), hashes[1:] != hashes[:-1]))]


def describe_sets(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, size, a 128-bit key of the shingle set and its signature."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for hashes in shingle_sets(batch["text"], width):
                key = np.array([hashes.sum(), mix(hashes ^ STEP).sum()], dtype=np.uint64)
                out.append((len(hashes), key.tobytes(), signature(hashes).tobytes()))
            yield pd.concat(
                [batch["doc_id"].reset_index(drop=True), pd.DataFrame(out, columns=["n_shingles", "key", "signature"])], axis=1
            )

    return documents.select("doc_id", "text").mapInPandas(
        describe, "doc_id bigint, n_shingles bigint, key binary, signature binary"
    )


def trees_due(trees: int, levels: int) -> int:
    """How many trees miss a pair as rarely after ``levels`` of branching as ``trees`` do after one.

    As one shared child is expected per node, a pair shares none with a chance of exp(-1).
    With more levels, only children count whose own branches do not die out.
    """
    lost = 0.0
    for _ in range(levels - 1):
        lost = math.exp(lost - 1)
    return math.ceil(trees / (1 - lost))


def levels_due(documents: int) -> int:
    """How many levels documents pass before they are compared."""
    levels = 1
    while documents > UNLIKE_PER_NODE * 256**levels:
        levels += 1
    return levels


def branch(threshold: float, roots: bool = False, level: int = 0, levels: int = 1):
    """Send documents from their nodes to child nodes, or from the ``roots`` of the trees ``done`` to ``due`` - 1.

    A node selects each signature entry with such a chance that a pair at the
    threshold is expected to share one child. Of several ``levels`` passed in a row each has
    its own entries, since an entry that is followed twice tells no documents apart.
    """
    own = np.arange(ENTRIES) % levels == level
    limit = np.where(own, np.uint64(int(2**64 / (threshold * own.sum()))), np.uint64(0))
    entry = np.arange(1, ENTRIES + 1, dtype=np.uint64) * STEP

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint8).reshape(-1, ENTRIES)
            if not len(batch):
                continue
            trees = range(batch["done"].min(), batch["due"].max()) if roots else [None]
            for t in trees:
                if roots:  # all documents are at the same root
                    node = mix(np.full(len(batch), t + 1, dtype=np.uint64))
                    entries = np.flatnonzero(mix(node[:1] ^ entry) < limit)
                    here = np.flatnonzero((batch["done"] <= t) & (batch["due"] > t))
                    row, chosen = np.repeat(here, len(entries)), np.tile(entries, len(here))
                else:
                    node = batch["node"].to_numpy().view(np.uint64)
                    row, chosen = np.nonzero(mix(node[:, None] ^ entry) < limit)
                child = mix(mix(node[row] + entry[chosen]) + marks[row, chosen])
                yield pd.DataFrame({
                    "node": child.view(np.int64),
                    "doc_id": batch["doc_id"].to_numpy()[row],
                    "signature": batch["signature"].to_numpy()[row],
                })

    return children


def plant(threshold: float, levels: int):
    """Send documents from the roots of their trees ``levels`` levels down."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for level in range(levels):
            batches = branch(threshold, level == 0, level, levels)(batches)
        yield from batches

    return nodes


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of entries in which signatures agree, row by row."""
    same = (a == b).view(np.uint64).sum(axis=1, dtype=np.uint64)  # eight counts of up to 8, a byte each
    return (same * np.uint64(0x0101010101010101) >> np.uint64(56)) / ENTRIES


def joining(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those pairs that join two groups not yet joined by the pairs before."""
    above: dict[int, int] = {}
    found = []
    for pair in pairs:
        a, b = pair
        while a in above:
            a = above[a]
        while b in above:
            b = above[b]
        if a != b:
            above[max(a, b)] = min(a, b)
            found.append(pair)
    return found


def small_node_links(ids: np.ndarray, marks: np.ndarray, end: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that join the similar documents of each node; ``end`` tells where the node of a row ends."""
    at, step, pairs = np.arange(len(ids)), 1, []
    while len(at := at[at + step < end[at]]):
        near = at[likeness(marks[at], marks[at + step]) >= least]
        pairs += zip(near.tolist(), (near + step).tolist())
        step += 1
    return [(int(ids[a]), int(ids[b])) for a, b in joining(pairs)]


def compare_nodes(least: float, same: float):
    """Links that join the similar documents of each node; documents of split nodes go on.

    Rows are sorted by node. Enough links are returned to connect all pairs of a node whose
    signatures agree in at least ``least`` of their entries. Of a node that is split over
    several tasks, every document without a near copy (``same``) among the others is
    returned for the next level.
    """

    def links(ids: np.ndarray, marks: np.ndarray, split: bool) -> tuple[list[tuple[int, int]], np.ndarray]:
        group, found, alive = np.arange(len(ids)), [], np.ones(len(ids), dtype=bool)
        for p in range(len(ids)):
            if not alive[p]:
                continue
            others = np.flatnonzero(alive & (np.arange(len(ids)) > p)) if split else np.flatnonzero(group != group[p])
            if not len(others):
                break
            alike = likeness(marks[others], marks[p])
            for o in others[alike >= least]:
                if group[o] != group[p]:
                    found.append((int(ids[p]), int(ids[o])))
                    group[group == group[o]] = group[p]
            if split:
                alive[others[alike >= same]] = False
        return found, alive

    def complete_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []  # the rows of the last node so far
        for batch in batches:
            if not len(batch):
                continue
            place = (batch["node"].to_numpy(), batch["part"].to_numpy())
            last = np.flatnonzero((place[0] != place[0][-1]) | (place[1] != place[1][-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if rest and (rest[0]["node"].iloc[0], rest[0]["part"].iloc[0]) != (place[0][0], place[1][0]):
                yield pd.concat(rest, ignore_index=True)
                rest = []
            if cut:
                yield pd.concat([*rest, batch.iloc[:cut]], ignore_index=True)
                rest = []
            rest.append(batch.iloc[cut:])
        if rest:
            yield pd.concat(rest, ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in complete_nodes(batches):
            node, part, ids = (rows[c].to_numpy() for c in ("node", "part", "doc_id"))
            split = rows["parts"].to_numpy() > 1
            first = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (part[1:] != part[:-1]))))
            end = np.append(first[1:], len(rows))
            marks = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(-1, ENTRIES)
            small = (end - first <= SMALL_NODE) & ~split[first]
            ends = np.repeat(np.where(small, end, 0), end - first)
            pairs, going = small_node_links(ids, marks, ends, least), []
            for a, b in zip(first[~small], end[~small]):
                found, alive = links(ids[a:b], marks[a:b], bool(split[a]))
                pairs += found
                if split[a]:
                    going.append(a + np.flatnonzero(alive))
            yield pd.DataFrame(pairs, columns=["a", "b"]).astype("Int64").assign(node=None, signature=None)
            if going:
                on = rows.iloc[np.concatenate(going)]
                yield pd.DataFrame({"a": on["doc_id"], "b": None, "node": on["node"], "signature": on["signature"]})

    return run


def tree_links(
    planted: DataFrame, threshold: float, trees: int, node_rows: int, levels: int
) -> tuple[DataFrame, DataFrame | None]:
    """Links found in the trees ``done`` to ``due`` - 1 of each document, and how many trees are due by the levels reached.

    Documents are first compared ``levels`` levels down. The second table has ``doc_id`` and ``wanted``
    for every branching below that; it is None if there was none.
    """
    nodes = planted.mapInPandas(plant(threshold, levels), NODE)
    out, deep = None, None
    while True:
        large = nodes.groupBy("node").count().where(F.col("count") > node_rows)
        large = large.select("node", F.ceil(F.col("count") / node_rows).cast("int").alias("parts")).checkpoint()
        n_large = large.count()
        dealt = nodes.withColumn("parts", F.lit(1))
        if n_large:
            # A few large nodes fit in every executor; beyond that the join shuffles.
            dealt = nodes.join(F.broadcast(large) if n_large <= 100_000 else large, "node", "left").fillna(1, ["parts"])
        dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        found = (
            dealt.repartition("node", "part")
            .sortWithinPartitions("node", "part", "doc_id")
            .mapInPandas(compare_nodes(threshold - 0.2, 0.95), "a bigint, b bigint, node bigint, signature binary")
        )
        if n_large:
            found = found.checkpoint()
        links = found.where("b is not null").select("a", "b")
        out = links if out is None else out.union(links)
        if not n_large:
            return out, deep
        levels += 1
        going = found.where("b is null").select("node", F.col("a").alias("doc_id"), "signature")
        reached = going.select("doc_id", F.lit(trees_due(trees, levels)).alias("wanted"))
        deep = reached if deep is None else deep.union(reached)
        nodes = going.mapInPandas(branch(threshold), NODE).checkpoint()


def proposed_links(sets: DataFrame, threshold: float, trees: int, node_rows: int) -> DataFrame:
    """Links that connect all documents that look similar by their signatures.

    Documents that had to branch further in the first trees go through more of them.
    """
    levels = levels_due(sets.count())
    first = trees_due(trees, levels)
    planted = sets.select("doc_id", "signature", F.lit(0).alias("done"), F.lit(first).alias("due"))
    out, deep = tree_links(planted, threshold, trees, node_rows, levels)
    if deep is not None:
        deep = deep.groupBy("doc_id").agg(F.max("wanted").alias("due"))
        planted = sets.select("doc_id", "signature", F.lit(first).alias("done")).join(deep, "doc_id").checkpoint()
        out = out.union(tree_links(planted, threshold, trees, node_rows, levels)[0])
    return out.distinct()


def confirm_links(width: int, percent: int):
    """Links of one group confirmed on the full shingle sets: enough to connect all similar documents.

    Only pairs with a row that ``asks`` are compared.
    """

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id")
        ids, asks = group["doc_id"].to_numpy(), group["asks"].to_numpy()
        sets = list(shingle_sets(group["text"], width))
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        every = np.concatenate(sets)
        order = np.argsort(every)
        number = np.empty(len(every), dtype=np.int64)
        number[order] = np.cumsum(np.concatenate(([0], every[order][1:] != every[order][:-1])))
        held = np.zeros(len(every), dtype=np.int32)
        part, found = np.arange(len(ids)), []
        for p in np.flatnonzero(asks):
            if (part == part[p]).all():
                break
            own = number[starts[p] : starts[p] + sizes[p]]
            held[own] = 1
            shared = np.add.reduceat(held[number], starts)
            held[own] = 0
            for o in np.flatnonzero((part != part[p]) & (100 * shared >= percent * (sizes + sizes[p] - shared))):
                if part[o] != part[p]:
                    found.append((int(ids[p]), int(ids[o])))
                    part[part == part[o]] = part[p]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return confirm


def confirmed_links(documents: DataFrame, groups: DataFrame, width: int, percent: int, group_rows: int) -> DataFrame:
    """Exact links within proposed groups (``id``, ``component``).

    A group of more than ``group_rows`` documents is split. Its parts share a few
    pivots, which join most of it; the documents outside its largest class are
    then compared with all others. For this both are dealt into blocks of about
    ``group_rows``, and each pair of blocks is compared on its own, so that no
    task holds more than two blocks however few documents the pivots join.
    """
    confirm = confirm_links(width, percent)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("parts"))
    members = groups.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = members.withColumn("asks", F.lit(True)).checkpoint()
    texts = documents.select(F.col("doc_id").alias("id"), "text")

    def links(rows: DataFrame) -> DataFrame:
        joined = texts.join(rows, "id").select(F.col("id").alias("doc_id"), "text", "component", "part", "asks")
        return joined.groupBy("component", "part").applyInPandas(confirm, "a bigint, b bigint")

    split = members.where("parts > 1")
    if split.isEmpty():
        return links(members)
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pivots = split.groupBy("component", "parts", F.pmod(F.xxhash64("id"), F.lit(8))).agg(F.min("id").alias("id"))
    pivots = pivots.select("component", "id", "parts", everywhere.alias("part"), F.lit(True).alias("asks"))
    first = links(members.unionByName(pivots)).checkpoint()
    classes = connected_components(first.union(split.select("id", "id")))
    placed = split.join(classes.withColumnRenamed("component", "class"), "id")
    largest = placed.groupBy("component", "class").count().groupBy("component").agg(F.max_by("class", "count").alias("main"))
    outside = F.col("class") != F.col("main")
    placed = placed.join(largest, "component").select("component", "id", outside.alias("outside"))
    blocks = placed.groupBy("component").agg(
        F.ceil(F.count_if("outside") / group_rows).alias("asking"), F.ceil(F.count_if(~F.col("outside")) / group_rows).alias("others")
    )
    # Blocks are numbered through, the asking ones first. A document meets all blocks, or only the asking ones.
    dealt = placed.join(blocks.where("asking > 0"), "component").select(
        "component",
        "id",
        F.expr("if(outside, pmod(xxhash64(id), asking), asking + pmod(xxhash64(id), others))").alias("block"),
        (F.col("asking") + F.col("others")).alias("blocks"),
        F.explode(F.expr("sequence(0, if(outside, asking + others, asking) - 1)")).alias("met"),
    )
    pair = F.least("block", "met") * F.col("blocks") + F.greatest("block", "met")
    return first.union(links(dealt.select("component", "id", pair.alias("part"), (F.col("block") <= F.col("met")).alias("asks"))))


def near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    trees: int = 12,
    node_rows: int = 5000,
    group_rows: int = 2000,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable over near-duplicate links.

    Documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` percent of their union. A shorter text is one shingle; a text without
    words (or null) is linked with nothing. ``trees`` sets the recall: a pair at the
    threshold misses all of 12 trees about once in 100,000. Documents in nodes that had
    to branch again go through more trees, which keeps this rate. Rows with a null id are
    left out, repeated ids are one document, and other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    sets = describe_sets(documents, width).checkpoint()
    filled = sets.where("n_shingles > 0")
    alike = filled.groupBy("key").agg(F.min("doc_id").alias("first"), F.min("signature").alias("signature"))
    distinct = alike.select(F.col("first").alias("doc_id"), "signature").checkpoint()
    groups = connected_components(proposed_links(distinct, percent / 100, trees, node_rows))
    links = confirmed_links(documents, groups, width, percent, group_rows)
    classes = connected_components(links).withColumnRenamed("id", "first")
    keys = alike.select("key", "first").join(classes, "first", "left")
    keys = keys.select("key", F.coalesce("component", "first").alias("component"))
    return sets.join(keys, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )
