"""Quality classifier that learns from trusted good texts and texts without labels.

Nobody labels bad web text. The risk on bad texts is therefore estimated as that on
unlabelled texts less the share that good texts among them cause, and kept from
becoming negative, which is where a model would start to learn its sample by heart.
The share of good texts among the unlabelled ones is estimated from the texts too.

A text is described by its style rather than its words: shares of kinds of characters,
and how much it repeats itself. Each share falls into one of a few ranges, and a
range has a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.words import shingles, text_chunks, word_hashes

# Kinds of bytes; every byte of a character beyond ASCII counts as a letter.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"-()",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
KIND_OF = np.full(256, len(KINDS), dtype=np.uint8)
for number, members in enumerate(KINDS):
    KIND_OF[np.frombuffer(members, dtype=np.uint8)] = number
N_STYLE = len(KINDS) + 4
# Where the ranges of a share begin, as quantiles of the unlabelled texts.
RANGES = (0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.94, 0.97, 0.99)


def styles(texts: list[bytes]) -> np.ndarray:
    """One row of shares per text: kinds of characters, word length and repetition. An empty text has zeros."""
    out = np.zeros((len(texts), N_STYLE))
    sizes = np.array([len(t) for t in texts])
    kinds = KIND_OF[np.frombuffer(b"".join(texts), dtype=np.uint8)]
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    starts = np.cumsum(sizes)[filled] - sizes[filled]
    for kind in range(len(KINDS)):
        out[filled, kind] = np.add.reduceat(kinds == kind, starts, dtype=np.int64) / sizes[filled]
    words, bounds = word_hashes(texts)
    for i in filled:
        own = words[bounds[i] : bounds[i + 1]]
        if len(own):
            runs = shingles(own, 3)
            out[i, -4:] = (
                min((sizes[i] - len(own)) / len(own), 30) / 30,
                (own[1:] == own[:-1]).mean() if len(own) > 1 else 0,
                (own[2:] == own[:-2]).mean() if len(own) > 2 else 0,
                1 - len(np.unique(runs)) / len(runs),
            )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Per share the lower ends of its ranges and their weights, the offset, and the estimated share of good texts."""

    edges: tuple[np.ndarray, ...]
    weights: tuple[np.ndarray, ...]
    offset: float
    prior: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        total = np.full(len(texts), self.offset)
        for share, edges, weights in zip(styles(texts).T, self.edges, self.weights):
            total += weights[np.searchsorted(edges, share, side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def sampled_styles(documents: DataFrame, trusted: DataFrame, max_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Styles of at most ``max_rows`` trusted texts and as many of all texts."""

    def sample(rows: DataFrame, good: bool) -> DataFrame:
        order = F.xxhash64("doc_id", F.lit(seed + good))
        return rows.where("doc_id is not null").select("doc_id").orderBy(order).limit(max_rows).distinct().withColumn("good", F.lit(good))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [row for _, chunk in text_chunks(batch["text"]) for row in styles(chunk)]
            yield pd.DataFrame({"good": batch["good"], "style": found})

    # The samples are bounded by max_rows, so every executor can hold their ids.
    ids = sample(trusted, True).unionByName(sample(documents, False))
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(ids), "doc_id")
        .select("good", "text")
        .mapInPandas(describe, "good boolean, style array<double>")
        .limit(4 * max_rows)  # an id may stand in many rows
        .toPandas()
    )
    good = rows["good"].to_numpy(dtype=bool)
    found = np.array(rows["style"].to_list(), dtype=float).reshape(-1, N_STYLE)
    return found[good], found[~good]


def train_quality(documents: DataFrame, trusted: DataFrame, *, max_rows: int = 12_000, seed: int = 5) -> QualityModel:
    """Fit the classifier on documents whose ids stand in ``trusted`` and on unlabelled ones.

    ``documents`` has ``doc_id`` and ``text``, ``trusted`` has ``doc_id``. Of each kind at most
    ``max_rows`` are used, those with the lowest hash of their id, whatever the size of the
    tables. Rows without an id are left out. Without trusted texts every text scores 0.5.
    """
    good, mixed = sampled_styles(documents, trusted, max_rows, seed)
    edges = tuple(np.unique(np.quantile(mixed[:, i], RANGES)) if len(mixed) else np.zeros(0) for i in range(N_STYLE))
    if not len(good) or not len(mixed):
        return QualityModel(edges, tuple(np.zeros(len(e) + 1) for e in edges), 0.0, 0.5)
    sizes = [len(e) + 1 for e in edges]
    firsts = np.cumsum(sizes) - sizes

    def matrix(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), sum(sizes)), dtype=np.float32)
        for share, e, first in zip(rows.T, edges, firsts):
            out[np.arange(len(rows)), first + np.searchsorted(e, share, side="right")] = 1
        return out

    x_good, x_mixed = matrix(good), matrix(mixed)
    # One half of the rows tells good from mixed texts, the other half shows how well.
    order = fit_order(x_good[::2], x_mixed[::2])
    prior = good_share(x_good[1::2] @ order, x_mixed[1::2] @ order)
    weights, offset = fit(x_good, x_mixed, prior)
    return QualityModel(edges, tuple(np.split(weights, firsts[1:])), offset, prior)


def good_share(good: np.ndarray, mixed: np.ndarray, sure: float = 0.05) -> float:
    """The share of good texts in a mixture, by values that good texts tend to exceed.

    Above any value, the mixture has at least its good texts, so the lowest ratio of both
    tails bounds the share. Each ratio is raised by its likely error, or rare tails would win.
    """
    if not len(good) or not len(mixed):
        return 0.5
    cuts = np.unique(good)
    above = [1 - np.searchsorted(np.sort(v), cuts) / len(v) for v in (good, mixed)]
    error = np.sqrt(np.log(4 / sure) / 2) * (len(good) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((above[1] + error) / above[0])
    return float(np.clip(above[1][best] / above[0][best], 0.01, 0.99))


def fit_order(good: np.ndarray, mixed: np.ndarray, ridge: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Weights of a logistic model that tells good texts from mixed ones, by Newton's method."""
    rows = np.concatenate((good, mixed))
    share = np.repeat((0.5 / len(good), 0.5 / len(mixed)), (len(good), len(mixed)))
    is_good = np.arange(len(rows)) < len(good)
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (share * (p - is_good)) + ridge * weights
        curve = (rows * (share * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset with the lowest risk, by gradient descent with adapted step sizes.

    The loss of a text is the probability of the wrong class. The risk on bad texts is the loss of the
    mixture taken for bad less ``prior`` times that of good texts taken for bad; while it is
    below zero, a step raises it instead.
    """
    good, mixed = (np.column_stack((x, np.ones(len(x), dtype=np.float32))) for x in (good, mixed))
    weights = np.zeros(good.shape[1])
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x @ weights.astype(np.float32), -30, 30))) for x in (good, mixed))
        of_good = prior * (good.T @ (p_good * (1 - p_good))) / len(good)
        on_bad = (mixed.T @ (p_mixed * (1 - p_mixed))) / len(mixed) - of_good
        slope = on_bad - of_good if p_mixed.mean() >= prior * p_good.mean() else -on_bad
        slope[:-1] += ridge * weights[:-1]
        speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every whole text.

    A null or empty text gets the score of a text without characters. Repeated rows give repeated
    results; other columns are left out.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.scores(chunk) for _, chunk in text_chunks(batch.pop("text"))]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield batch.assign(score=scores, predicted=(scores >= 0.5).astype("int32"))

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double, predicted int")
