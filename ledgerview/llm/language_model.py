"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts word pairs in shards by the first word and single words in shards by
their own hash. Each shard is stored as arrays sorted by hash in a shared folder.
Scoring tasks map these files into memory, so a model may be larger than memory
and is never sent through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.arrays import ArrayFolder
from ledgerview.llm.words import STEP, mix, text_chunks, word_hashes
from ledgerview.session import new_work_folder

# Words are told apart by 48 bits of their hash; these two stand for the borders of a text.
BEGIN, END = np.uint64(1), np.uint64(2)
COUNTED = "shard int, words binary, kinds binary, counts binary, stats binary"


@dataclass(frozen=True)
class LanguageModel:
    """Where the model is stored, and its totals.

    ``pair_discounts`` and ``word_discounts`` are taken off counts of 1, 2 and more.
    """

    folder: str
    shards: int
    tokens: int
    words: int
    pairs: int
    word_rest: float
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]


def pairs_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token with the one before it, and where each text's tokens begin."""
    hashes, bounds = word_hashes(texts)
    words = np.maximum(hashes >> np.uint64(16), np.uint64(3))
    return np.insert(words, bounds[:-1], BEGIN), np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    """Deal words to shards in ascending order."""
    return (((words >> np.uint64(16)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def narrow(words: np.ndarray) -> bytes:
    """48-bit numbers in 6 bytes each."""
    return words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def widen(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def summed(before: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs, sorted, with their counts added up."""
    order = np.lexsort((words, before))
    before, words = before[order], words[order]
    first = np.flatnonzero(np.concatenate(([True], (before[1:] != before[:-1]) | (words[1:] != words[:-1]))))
    return before[first], words[first], np.add.reduceat(counts[order], first)


def slices(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard's slice of an ascending array of shard numbers."""
    first = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1])))
    for a, b in zip(first, [*first[1:], len(shards)]):
        yield int(shards[a]), slice(a, b)


def few_of_each(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == n).sum() for n in (1, 2, 3, 4)], dtype=np.int64)


def discounts(few: np.ndarray) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many are 1 to 4."""
    n1, n2, n3, n4 = (max(float(n), 1.0) for n in few)
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1))


def pair_key(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * STEP + words)


def small(array: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest unsigned type that holds them."""
    return array.astype(np.min_scalar_type(int(array.max(initial=0))))


def train_language_model(documents: DataFrame, *, shard_bytes: int = 16 << 20, held_pairs: int = 2_000_000) -> LanguageModel:
    """Count all texts of ``documents`` (column ``text``) and store the model.

    ``shard_bytes`` is the text per shard and ``held_pairs`` the pairs a task adds up
    before it sends them on. A null text counts as empty: an end without words.
    """
    spark = documents.sparkSession
    folder = ArrayFolder(new_work_folder(spark, "language-model"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // shard_bytes + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def sums() -> pd.DataFrame:
            before, words = (np.concatenate(part) for part in zip(*held))
            before, words, counts = summed(before, words, np.ones(len(words), dtype=np.uint32))
            rows = [
                (shard, narrow(before[s]), narrow(words[s]), counts[s].astype(np.uint32).tobytes())
                for shard, s in slices(shard_of(before, shards))
            ]
            return pd.DataFrame(rows, columns=["shard", "before", "words", "counts"])

        for batch in batches:
            for _, chunk in text_chunks(batch["text"]):
                before, words, _ = pairs_of(chunk)
                held.append((before, words))
                size += len(words)
                if size >= held_pairs:
                    yield sums()
                    held, size = [], 0
        if held:
            yield sums()

    def store_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        before, words, counts = summed(
            widen(b"".join(rows["before"])),
            widen(b"".join(rows["words"])),
            np.frombuffer(b"".join(rows["counts"]), dtype=np.uint32).astype(np.int64),
        )
        few = few_of_each(counts)
        keys = pair_key(before, words)
        order = np.argsort(keys)
        folder.save(f"pairs-{shard}", keys[order])
        folder.save(f"pair-counts-{shard}", small(counts[order]))
        first = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        folder.save(f"contexts-{shard}", before[first])
        follow = [np.add.reduceat(x.astype(np.float64), first) for x in (counts, counts == 1, counts == 2, counts > 2)]
        folder.save(f"context-counts-{shard}", np.column_stack(follow).astype(np.float32))
        # Of each second word: how many first words it follows here, and how often.
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
        kinds, counts, words = np.diff(np.append(first, len(words))), np.add.reduceat(counts, first), words[first]
        out = [(s, narrow(words[c]), kinds[c].tobytes(), counts[c].tobytes(), None) for s, c in slices(shard_of(words, shards))]
        out[0] = (*out[0][:4], few.tobytes())
        return pd.DataFrame(out, columns=["shard", "words", "kinds", "counts", "stats"])

    def store_words(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        words = widen(b"".join(rows["words"]))
        order = np.argsort(words)
        kinds, counts = (np.frombuffer(b"".join(rows[c]), dtype=np.int64)[order] for c in ("kinds", "counts"))
        words = words[order]
        first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
        kinds, counts = np.add.reduceat(kinds, first), np.add.reduceat(counts, first)
        folder.save(f"words-{shard}", words[first])
        folder.save(f"word-kinds-{shard}", small(kinds))
        folder.save(f"word-counts-{shard}", small(counts))
        stats = [np.frombuffer(s, dtype=np.int64) for s in rows["stats"] if s]
        few = np.sum(stats, axis=0) if stats else np.zeros(4, dtype=np.int64)
        more = [len(first), int(counts.sum()), int(kinds.sum()), int((kinds > 2).sum())]
        return pd.DataFrame([[*more, *few.tolist(), *few_of_each(kinds).tolist()]], columns=names)

    names = ["words", "tokens", "pairs", "frequent", *(f"pairs{n}" for n in (1, 2, 3, 4)), *(f"words{n}" for n in (1, 2, 3, 4))]
    pairs = documents.select("text").mapInPandas(count, "shard int, before binary, words binary, counts binary")
    words = pairs.groupBy("shard").applyInPandas(store_pairs, COUNTED)
    stored = words.groupBy("shard").applyInPandas(store_words, ", ".join(f"{n} bigint" for n in names))
    sums = stored.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first()
    word_discounts = discounts(np.array([sums[f"words{n}"] for n in (1, 2, 3, 4)]))
    taken = sum(d * n for d, n in zip(word_discounts, (sums["words1"], sums["words2"], sums["frequent"])))
    return LanguageModel(
        folder=folder.folder,
        shards=shards,
        tokens=sums["tokens"],
        words=sums["words"],
        pairs=sums["pairs"],
        word_rest=taken / sums["pairs"] if sums["pairs"] else 1.0,
        pair_discounts=discounts(np.array([sums[f"pairs{n}"] for n in (1, 2, 3, 4)])),
        word_discounts=word_discounts,
    )


class Lookup:
    """The model's arrays, mapped into memory shard by shard as they are needed."""

    def __init__(self, model: LanguageModel):
        self.model, self.folder, self.maps = model, ArrayFolder(model.folder), {}

    def array(self, name: str, shard: int) -> np.ndarray | None:
        if (name, shard) not in self.maps:
            try:
                self.maps[name, shard] = self.folder.load(f"{name}-{shard}")
            except FileNotFoundError:  # no word fell into this shard
                self.maps[name, shard] = None
        return self.maps[name, shard]

    def find(self, keys: np.ndarray, shards: np.ndarray, index: str, *tables: str) -> list[np.ndarray]:
        """The rows of the tables for each key, zeros where it is missing. Shards ascend."""
        out: list[np.ndarray | None] = [None] * len(tables)
        for shard, part in slices(shards) if len(shards) else ():
            known = self.array(index, shard)
            if known is None or not len(known):
                continue
            at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
            hit = known[at] == keys[part]
            for k, name in enumerate(tables):
                values = self.array(name, shard)
                if out[k] is None:
                    out[k] = np.zeros((len(keys), *values.shape[1:]))
                out[k][part][hit] = values[at[hit]]
        return out

    def chances(self, before: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word was counted, and its probability after the word before it."""
        model = self.model
        every, at = np.unique(np.concatenate((before, words)), return_inverse=True)
        shards = shard_of(every, model.shards)
        kinds, counts = self.find(every, shards, "words", "word-kinds", "word-counts")
        (follow,) = self.find(every, shards, "contexts", "context-counts")
        kinds, counts = (np.zeros(len(every)) if x is None else x for x in (kinds, counts))
        follow = np.zeros((len(every), 4)) if follow is None else follow
        single = np.maximum(kinds - discounted(kinds, model.word_discounts), 0) / max(model.pairs, 1)
        single += model.word_rest / (model.words + 1)
        seen = np.maximum(follow[:, 0], 1)
        rest = np.where(follow[:, 0] > 0, follow[:, 1:] @ np.array(model.pair_discounts) / seen, 1.0)
        before_at, word_at = at[: len(before)], at[len(before) :]
        keys, pair_shards = pair_key(before, words), shards[before_at]
        order = np.lexsort((keys, pair_shards))
        (found,) = self.find(keys[order], pair_shards[order], "pairs", "pair-counts")
        together = np.zeros(len(words))
        if found is not None:
            together[order] = found
        chance = np.maximum(together - discounted(together, model.pair_discounts), 0) / seen[before_at]
        chance += rest[before_at] * single[word_at]
        return counts[word_at], chance

    def scores(self, texts: list[bytes]) -> list[np.ndarray]:
        """Per text: tokens, known tokens, base score and score."""
        before, words, bounds = pairs_of(texts)
        counts, chance = self.chances(before, words)
        base = (counts + 1) / (self.model.tokens + self.model.words + 1)
        first = bounds[:-1]
        return [
            np.diff(bounds),
            np.add.reduceat((counts > 0).astype(np.int64), first),
            np.add.reduceat(np.log10(base), first),
            np.add.reduceat(np.log10(chance), first),
        ]


def discounted(counts: np.ndarray, taken: tuple[float, ...]) -> np.ndarray:
    """The discount of each count."""
    return np.array([0.0, *taken])[np.minimum(counts, 3).astype(np.int64)]


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """How likely the model finds every whole text.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens the model
    was trained on), ``train_tokens``, ``base_score`` (log10 probability by single-word
    counts plus one) and ``score`` (by the model). A null text counts as empty.
    Repeated rows give repeated results; other columns are left out.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = Lookup(model)
        for batch in batches:
            parts = [lookup.scores(chunk) for _, chunk in text_chunks(batch["text"], 4 << 20)]
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * 4
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(),
                **dict(zip(("n_tokens", "n_known", "base_score", "score"), columns)),
                "train_tokens": model.tokens,
            })

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInPandas(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
