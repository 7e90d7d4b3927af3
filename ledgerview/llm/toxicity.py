"""Toxicity classifier that ignores which group a text mentions.

A logistic model over words and word beginnings. For every labelled text that
names an identity group, a counterfactual copy names another group of the same
kind, and training penalises the squared difference between the two scores. So a
neutral mention of a group that toxic texts often name does not raise the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.words import text_chunks, word_hashes

# Terms that can stand for one another in a sentence, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("mexican", "american", "german", "french", "chinese", "african", "european"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
PREFIXES = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features (sorted hashes) of a text, and the score's offset."""

    features: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        total = np.full(len(texts), self.offset)
        if len(self.features):
            text_of, features = text_features(texts)
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            known = self.features[at] == features
            np.add.at(total, text_of[known], self.weights[at[known]])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, feature) pairs: 32-bit hashes of words and of their beginnings."""
    *hashes, bounds = word_hashes(texts, PREFIXES)
    word_of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    pairs = np.concatenate([(word_of << np.uint64(32)) | (h >> np.uint64(32)) for h in hashes])
    pairs = np.unique(pairs)
    return (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)


def swapped(text: str, identity_terms: tuple[tuple[str, ...], ...]) -> str | None:
    """The text with each identity term replaced by the next of its kind; None if it has none."""
    following = {t: kind[(i + 1) % len(kind)] for kind in identity_terms for i, t in enumerate(kind)}
    if not following:
        return None
    pattern = rf"\b(?:{'|'.join(map(re.escape, following))})\b"
    out, n = re.subn(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)
    return out if n else None


def labelled_features(identity_terms: tuple[tuple[str, ...], ...]):
    """Map labelled texts to their features and those of their counterfactual copies."""

    def blobs(texts: list[str | None]) -> list[bytes | None]:
        out: list[bytes | None] = []
        for _, chunk in text_chunks(texts):
            text_of, features = text_features(chunk)
            cuts = np.searchsorted(text_of, np.arange(1, len(chunk)))
            out += [part.tobytes() for part in np.split(features, cuts)]
        return [b if t is not None else None for b, t in zip(out, texts)]

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            yield pd.DataFrame({
                "label": batch["label"],
                "features": blobs(texts),
                "swapped": blobs([swapped(t, identity_terms) for t in texts]),
            })

    return features


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8_000,
    max_features: int = 500,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = 1.0,
    seed: int = 17,
) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. The sample takes the rows with the lowest hash of their id, whatever
    the table's size. ``fairness`` weighs the counterfactual penalty; 0 turns it
    off. Rows with a null id or label are left out; without rows of both classes
    every text scores the share of toxic labels (0 without labels).
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "label")
        .limit(max_rows)
    )
    # The sample is bounded by max_rows, so every executor can hold it.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("label", "text")
        .mapInPandas(labelled_features(identity_terms), "label double, features binary, swapped binary")
        .toPandas()
    )
    y = rows["label"].to_numpy(dtype=float)
    if not 0 < y.sum() < len(y):
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), 500.0 if share == 1 else -500.0)
    own = [np.frombuffer(b, dtype=np.uint32) for b in rows["features"]]
    other = [np.frombuffer(b, dtype=np.uint32) if b is not None else None for b in rows["swapped"]]
    chosen = telling_features(own, y, max_features)

    def matrix(sets: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sets), len(chosen)), dtype=np.float32)
        for row, features in enumerate(sets):
            out[row, np.searchsorted(chosen, features[np.isin(features, chosen)])] = 1
        return out

    x = matrix(own)
    paired = [i for i, features in enumerate(other) if features is not None]
    change = matrix([other[i] for i in paired]) - x[paired]
    weights, offset = fit(x, y, change, fairness)
    return ToxicityModel(chosen, weights, offset)


def telling_features(sets: list[np.ndarray], y: np.ndarray, most: int) -> np.ndarray:
    """The features of toxic texts that tell the classes apart best (G-test over text counts), sorted."""
    features, toxic = np.unique(np.concatenate([s for s, label in zip(sets, y) if label > 0.5]), return_counts=True)
    others = np.sort(np.concatenate([s for s, label in zip(sets, y) if label <= 0.5]))
    clean = np.searchsorted(others, features, side="right") - np.searchsorted(others, features)
    n_toxic, n_clean = (y > 0.5).sum(), (y <= 0.5).sum()
    gain = np.zeros(len(features))
    for seen, n in ((toxic, n_toxic), (clean, n_clean)):
        for part, share in ((seen, toxic + clean), (n - seen, len(y) - toxic - clean)):
            expected = share * n / len(y)
            gain += part * np.log(np.maximum(part, 1e-9) / np.maximum(expected, 1e-9))
    gain[toxic + clean < 2] = 0
    return np.sort(features[np.argsort(-gain, kind="stable")[:most]])


def fit(
    x: np.ndarray, y: np.ndarray, change: np.ndarray, fairness: float, ridge: float = 1e-3, steps: int = 600
) -> tuple[np.ndarray, float]:
    """Weights and offset of the logistic model, by accelerated gradient descent.

    Both classes count the same, however rare toxic texts are.
    ``change`` has a row per counterfactual pair: its features minus the original's.
    """
    share = np.where(y > 0.5, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    weights, offset = np.zeros(x.shape[1], dtype=np.float32), 0.0
    ahead, ahead_offset = weights.copy(), offset
    widest = max(float((x.sum(axis=1) + 1).max()), 1.0)
    widest_change = float(np.square(change).sum(axis=1).max()) if len(change) else 0.0
    rate = 1 / (0.25 * min(widest, 60.0) + 2 * fairness * widest_change + ridge)
    for step in range(1, steps + 1):
        error = share * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_offset, -30, 30))) - y)
        slope = x.T @ error.astype(np.float32) / len(y) + ridge * ahead
        if len(change):
            slope += 2 * fairness / len(change) * (change.T @ (change @ ahead))
        new, new_offset = ahead - rate * slope, ahead_offset - rate * float(error.mean())
        push = (step - 1) / (step + 2)
        ahead, ahead_offset = new + push * (new - weights), new_offset + push * (new_offset - offset)
        weights, offset = new, new_offset
    return weights.astype(float), offset


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every whole text.

    A null or empty text gets the score of a text without known words. Repeated
    rows give repeated results; other columns are left out.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.scores(chunk) for _, chunk in text_chunks(batch.pop("text"))]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield batch.assign(score=scores, predicted=(scores >= 0.5).astype("int32"))

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double, predicted int")
