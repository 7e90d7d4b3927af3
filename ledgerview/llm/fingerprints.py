"""Document fingerprints that estimate overlap between texts of any lengths.

A fingerprint keeps every hash of a five-word shingle below a fixed fraction of
the hash range. Fingerprints of parts merge into that of the whole, and because
the fraction does not depend on a text's length, a short text's share in a long
one can be estimated as well as the likeness of two similar texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.words import shingles, text_chunks, word_hashes

WIDTH = 5
FRACTION = 1 / 8


def sketches(texts: list[str | None], width: int = WIDTH, fraction: float = FRACTION) -> list[np.ndarray]:
    """The sorted hashes kept of each text.

    A text whose hashes all lie above the threshold keeps its smallest one, so
    only a text without words has an empty fingerprint.
    """
    limit = np.uint64(int(fraction * 2**64) - 1)
    out: list[np.ndarray] = []
    for _, chunk in text_chunks(texts):
        words, bounds = word_hashes(chunk)
        for a, b in zip(bounds[:-1], bounds[1:]):
            hashes = shingles(words[a:b], width)
            kept = hashes[hashes <= limit]
            out.append(np.unique(kept) if len(kept) else hashes[hashes.argmin() :][:1] if len(hashes) else hashes)
    return out


def merge(a: np.ndarray, b: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    """The fingerprint of two texts together."""
    both = np.union1d(a, b)
    kept = both[both <= np.uint64(int(fraction * 2**64) - 1)]
    return kept if len(kept) else both[:1]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated shared part of all shingles of two texts; 1 if both have none."""
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated part of the first text's shingles that the second one has; 1 if it has none."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def encode(sketch: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits per hash, ascending."""
    return sketch.astype(">u8").tobytes().hex()


def decode(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint written by :func:`encode`."""
    return np.frombuffer(bytes.fromhex(fingerprint), dtype=">u8").astype(np.uint64)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_descending_runs(documents: DataFrame, runs: int) -> DataFrame:
    """Deal documents into runs of neighbouring ids; each run also ends with its successor's first row.

    Adds ``run`` (0 has the largest ids) and ``borrowed``, true for the copied
    first rows. The run after the last is the first. Null ids count as smallest.
    """
    ids = documents.select(F.col("doc_id").cast("double").alias("id"))
    steps = [i / runs for i in range(1, runs)]
    bounds = sorted(set(ids.approxQuantile("id", steps, 0.25 / runs))) if steps else []
    above = F.filter(F.array(*map(F.lit, bounds)), lambda b: b > F.col("doc_id").cast("double"))
    number = F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(F.size(above)) if bounds else F.lit(0)
    dealt = documents.withColumn("run", number.cast("int"))
    # One row per run: its largest id.
    firsts = {r["run"]: r["first"] for r in dealt.groupBy("run").agg(F.max("doc_id").alias("first")).collect()}
    order = sorted(firsts)
    before = [(order[i - 1], firsts[run], run) for i, run in enumerate(order)]
    copies = F.filter(
        F.array(*[F.struct(F.lit(a).alias("to"), F.lit(i).cast("bigint").alias("id"), F.lit(b).alias("own")) for a, i, b in before]),
        lambda x: (x["own"] == F.col("run")) & x["id"].eqNullSafe(F.col("doc_id")),
    ) if before else F.array()
    places = F.concat(
        F.array(F.struct(F.col("run"), F.lit(False).alias("borrowed"))),
        F.transform(copies, lambda x: F.struct(x["to"].alias("run"), F.lit(True).alias("borrowed"))),
    ) if before else F.array(F.struct(F.col("run"), F.lit(False).alias("borrowed")))
    return dealt.withColumn("place", F.explode(places)).select(
        "doc_id", "text", F.col("place.run").alias("run"), F.col("place.borrowed").alias("borrowed")
    )


def fingerprint_documents(documents: DataFrame, runs: int) -> DataFrame:
    """Fingerprints of every text, of its edited version and how alike they are.

    The edited version ends with the beginning of the next document by descending
    ``doc_id`` (after the last comes the first). ``near_edited`` compares a text
    with its edited version and ``near_next`` with the next document. Documents
    are sorted within ``runs`` ranges of ids and each is read once.

    Null texts count as empty, null ids come last, and rows with equal ids are
    ordered by text. Other columns are left out.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the row that waits for its successor: run, id, text, fingerprint
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            own = sketches(texts)
            pairs = []
            for run, borrowed, doc_id, text, sketch in zip(batch["run"], batch["borrowed"], batch["doc_id"], texts, own):
                if last is not None and last[0] == run:
                    pairs.append((*last[1:], text, sketch))
                last = None if borrowed else (run, doc_id, text, sketch)
            if not pairs:
                continue
            changed = [edited(text, following) for _, text, _, following, _ in pairs]
            changed_sketches = sketches(changed)
            yield pd.DataFrame({
                "doc_id": pd.array([p[0] for p in pairs], dtype="Int64"),
                "n_chars": [len(p[1]) for p in pairs],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
                "fingerprint": [encode(p[2]) for p in pairs],
                "edited_fingerprint": [encode(s) for s in changed_sketches],
                "near_edited": [likeness(p[2], s) for p, s in zip(pairs, changed_sketches)],
                "near_next": [likeness(p[2], p[4]) for p in pairs],
            })

    dealt = in_descending_runs(documents.select("doc_id", "text"), runs)
    return (
        dealt.repartition(runs, "run")
        .sortWithinPartitions("run", "borrowed", F.desc_nulls_last("doc_id"), "text")
        .mapInPandas(
            compare,
            "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double",
        )
    )
