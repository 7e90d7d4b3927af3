"""Exact removal of passages that an earlier document already has.

Suffixes are sorted by bucket-pointer refinement: positions start in buckets by
their first bytes, and buckets are refined by sorting on the bucket numbers of
later offsets, each pass reusing the numbers of the one before. Only the first
``length`` bytes matter, so refinement ends there.

To sort in parallel, every window of ``length`` bytes belongs to the smallest
hash among its grams. Equal windows have the same smallest hash and so meet in
one task. Each step works on groups of bounded size:

1. Blocks of documents send the distinct hashes they hold.
2. Hashes that several blocks hold are marked, with very frequent ones apart.
3. Blocks send a digest of each distinct piece of text around a marked hash. A
   piece of a very frequent hash is sent window by window, which spreads it.
4. Of equal pieces only the first document's stays. If pieces of a hash differ,
   their text is asked for, once per distinct piece: most of a copied passage
   never leaves its block.
5. Each group of differing pieces is sorted; what an earlier document has is
   reported back to the block, which cuts it out.

A piece is known by its 64-bit hash and a 64-bit digest together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.words import BYTE_CODES, mix, powers

GRAM = 16
LAST_ID = np.iinfo(np.int64).max


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the GRAM bytes from each position on, by doubling."""
    hashes, step = BYTE_CODES[data], 1
    while step < GRAM:
        hashes = hashes[:-step] * powers(step + 1)[step] + hashes[step:]
        step *= 2
    return mix(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_runs(texts: list[bytes], length: int, piece: int = 1 << 17) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same smallest hash: text, offset, number, hash.

    Long texts are hashed in pieces that overlap by one byte less than a window.
    """
    cut = [(i, a) for i, t in enumerate(texts) for a in range(0, len(t) - length + 1, piece)]
    found, held, size = [], [], 0
    for k, (i, a) in enumerate(cut):
        held.append((i, a, texts[i][a : a + piece + length - 1]))
        size += len(held[-1][2])
        if size < piece and k + 1 < len(cut):
            continue
        data = np.frombuffer(b"".join(p for _, _, p in held), dtype=np.uint8)
        ends = np.cumsum([len(p) for _, _, p in held])
        counts = np.array([len(p) - length + 1 for _, _, p in held])
        keys = mix(sliding_min(gram_hashes(data), length - GRAM + 1))  # spread: the smallest hashes are all low
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        starts = np.concatenate(([0], ends[:-1]))
        new[starts] = True
        stops = (starts + counts)[:-1]  # windows from here to the next text cross its start
        new[stops] = True
        first = np.flatnonzero(new)
        owner = np.searchsorted(ends, first, side="right")
        inside = first < starts[owner] + counts[owner]
        number = np.diff(np.append(first, len(keys)))
        text_of, offsets = np.array([(i, a) for i, a, _ in held]).T
        first, owner, number = first[inside], owner[inside], number[inside]
        found.append((text_of[owner], first - starts[owner] + offsets[owner], number, keys[first]))
        held, size = [], 0
    if not found:
        return (*[np.zeros(0, dtype=np.int64)] * 3, np.zeros(0, dtype=np.uint64))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def refine_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """Bucket numbers of all positions: equal exactly where the next ``depth`` bytes are equal.

    A bucket's number is the place of its first suffix in sorted order. Positions
    less than ``depth`` bytes from the end have no use and get any number. Takes up
    to 2 GB of text.
    """
    data = np.append(data, np.zeros(depth, dtype=np.uint8))
    known = min(8, depth)
    first = np.zeros(len(data) - known + 1, dtype=np.uint64)
    for k in range(known):
        first = (first << np.uint64(8)) | data[k : len(data) - known + 1 + k]
    order = np.argsort(first)
    bucket = np.empty(len(first), dtype=np.int64)
    new = np.concatenate(([True], first[order][1:] != first[order][:-1]))
    bucket[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    while known < depth:
        step = min(known, depth - known)
        later = np.append(bucket[step:], np.zeros(step, dtype=np.int64))
        sizes = np.bincount(bucket, minlength=len(bucket))
        open_ones = np.flatnonzero(sizes[bucket] > 1)  # single suffixes are in their final place
        order = open_ones[np.argsort((bucket[open_ones] << 32) | later[open_ones])]
        own, pointer = bucket[order], later[order]
        new_bucket = np.concatenate(([True], own[1:] != own[:-1]))
        new = new_bucket | np.concatenate(([True], pointer[1:] != pointer[:-1]))
        place = np.arange(len(order))
        start = np.maximum.accumulate(np.where(new_bucket, place, 0))
        refined = np.maximum.accumulate(np.where(new, place, 0))
        bucket = bucket.copy()
        bucket[order] = own + refined - start
        known += step
    return bucket[: len(data) - depth]


def seen_earlier(pieces: list[bytes], ids: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Windows that a piece of a document with a smaller id has too: piece, first window, number."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    counts = sizes - length + 1
    piece_of = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    bucket = refine_buckets(data, length)[(np.cumsum(sizes) - sizes)[piece_of] + place]
    smallest = np.full(len(data) + length, LAST_ID)
    np.minimum.at(smallest, bucket, ids[piece_of])
    hit = np.flatnonzero(smallest[bucket] < ids[piece_of])
    if not len(hit):
        return []
    new = np.concatenate(([True], (np.diff(hit) != 1) | (np.diff(piece_of[hit]) != 0)))
    first = np.flatnonzero(new)
    number = np.diff(np.append(first, len(hit)))
    return list(zip(piece_of[hit[first]].tolist(), place[hit[first]].tolist(), number.tolist()))


def joined_runs(runs: list[tuple[int, int, int]] | np.ndarray) -> bytes:
    """Runs of windows (text, first window, number), neighbouring ones joined, as 32-bit numbers."""
    runs = np.array(runs, dtype=np.int32).reshape(-1, 3)
    text, first, number = runs[np.lexsort(runs.T[::-1])].T
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (first[1:] != first[:-1] + number[:-1])
    at = np.flatnonzero(new)
    number = np.add.reduceat(number, at, dtype=np.int32) if len(at) else number
    return np.stack((text[at], first[at], number)).tobytes()


def to_planes(values: np.ndarray) -> bytes:
    """Integers with all their first bytes together, then all second ones: the many zeros of small numbers compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(values.size, values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def compare_digests(docs: np.ndarray, keys: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces an earlier document has too, and which others share their hash with a different piece."""
    order = np.lexsort((docs, digests, keys))
    docs, keys, digests = docs[order], keys[order], digests[order]
    new_key = np.ones(len(keys), dtype=bool)
    new_key[1:] = keys[1:] != keys[:-1]
    new_piece = new_key.copy()
    new_piece[1:] |= digests[1:] != digests[:-1]
    key_of = np.cumsum(new_key) - 1
    repeated, differing = np.empty((2, len(keys)), dtype=bool)
    repeated[order] = docs > docs[new_piece][np.cumsum(new_piece) - 1]
    differing[order] = np.bincount(key_of[new_piece], minlength=1)[key_of] > 1
    return repeated, differing & ~repeated


def ordered_block(block: pd.DataFrame) -> tuple[np.ndarray, list[bytes]]:
    """The ids and texts of a block in the order that all steps number them by."""
    block = block.sort_values("id" if block["id"].is_unique else ["id", "text"])
    return block["id"].to_numpy(), [t.encode() for t in block["text"]]


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Deal hashes to buckets in ascending order."""
    return (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    keys = np.sort(keys)
    return keys[np.concatenate((np.ones(min(len(keys), 1), dtype=bool), keys[1:] != keys[:-1]))]


def by_bucket(buckets: np.ndarray) -> list[tuple[int, slice]]:
    """The slice of each bucket in an ascending array."""
    first = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1]))) if len(buckets) else []
    return [(int(buckets[a]), slice(a, b)) for a, b in zip(first, [*first[1:], len(buckets)])]


def remove_repeated_spans(
    documents: DataFrame,
    *,
    length: int = 50,
    block_bytes: int = 4 << 20,
    sort_bytes: int = 1 << 18,
    frequent: int = 1000,
) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes). Strings are compared over the whole
    input as UTF-8, within documents only. ``block_bytes`` is the text handled at
    once and ``sort_bytes`` that sorted at once; hashes held by more than ``frequent`` blocks are spread out.

    Null texts count as empty. Rows with equal ids are one document to each other:
    neither loses text to the other. A null id counts as the largest. Other columns
    are left out.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // block_bytes + 1)
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))

    def distinct_hashes(block: pd.DataFrame) -> pd.DataFrame:
        _, texts = ordered_block(block)
        keys = distinct(window_runs(texts, length)[3])
        parts = by_bucket(bucket_of(keys, n))
        return pd.DataFrame({
            "block": block["block"].iloc[0],
            "bucket": [b for b, _ in parts],
            # The bucket tells the upper half; two hashes taken for one only cost a needless digest.
            "keys": [keys[s].astype(np.uint32).tobytes() for _, s in parts],
        })

    def mark_shared(bucket: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(b, dtype=np.uint32) for b in bucket["keys"]]
        _, at, holders = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        marks = ((holders > 1).astype(np.uint8) + (holders > frequent))[at].astype(np.uint8)
        parts = np.split(marks, np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"block": bucket["block"], "bucket": bucket["bucket"], "marks": [p.tobytes() for p in parts]})

    def shared_digests(block: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        ids, texts = ordered_block(block)
        text_of, offsets, numbers, keys = window_runs(texts, length)
        known = distinct(keys)
        at = np.searchsorted(known, keys)
        mark = np.frombuffer(b"".join(marks.sort_values("bucket")["marks"]), dtype=np.uint8).copy()
        low, high = np.full(len(known), len(texts)), np.full(len(known), -1)
        np.minimum.at(low, at, text_of)
        np.maximum.at(high, at, text_of)
        mark[(low < high) & (mark == 0)] = 1
        chosen = np.flatnonzero(mark[at] > 0)
        chosen = chosen[np.argsort(keys[chosen], kind="stable")]  # within a hash by ascending id
        out: dict[int, list[tuple]] = {}
        settled: list[tuple[int, int, int]] = []  # an earlier document of this block has the whole piece
        first_id: dict[tuple[int, int], int] = {}

        def send(i: int, offset: int, number: int, key: int | None, bucket: int = 0) -> None:
            doc = int(ids[i])
            digest = hashlib.blake2b(texts[i][offset : offset + number + length - 1], digest_size=16).digest()
            if key is None:
                key = int.from_bytes(digest[8:], "little")
                bucket = key % n
            own = int.from_bytes(digest[:8], "little")
            if first_id.setdefault((key, own), doc) < doc:
                settled.append((i, offset, number))
            else:
                out.setdefault(bucket, []).append((doc, i, offset, number, key, own))

        for i, offset, number, key, m, bucket in zip(
            *(a[chosen].tolist() for a in (text_of, offsets, numbers, keys, mark[at], bucket_of(keys, n)))
        ):
            if m < 2:
                send(i, offset, number, key, bucket)
                continue
            for k in range(offset, offset + number):
                send(i, k, 1, None)
        own_block = int(block["block"].iloc[0])
        rows = [(own_block, bucket, *packed(records), b"") for bucket, records in out.items()]
        if settled:
            rows.append((own_block, own_block, *packed([]), joined_runs(settled)))
        return pd.DataFrame(rows, columns=["block", "bucket", "docs", "numbers", "keys", "digests", "settled"])

    def packed(records: list[tuple]) -> tuple[bytes, bytes, bytes, bytes]:
        return (
            to_planes(np.array([r[0] for r in records], dtype=np.int64)),
            to_planes(np.array([r[1:4] for r in records], dtype=np.int32)),
            np.array([r[4] for r in records], dtype=np.uint64).tobytes(),
            np.array([r[5] for r in records], dtype=np.uint64).tobytes(),
        )

    def settle_equal_pieces(bucket: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(b, dtype=np.uint64) for b in bucket["keys"]]
        digests = [np.frombuffer(b, dtype=np.uint64) for b in bucket["digests"]]
        docs = [from_planes(b, np.int64) for b in bucket["docs"]]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        repeated, differing = (np.split(a, cuts) for a in compare_digests(*map(np.concatenate, (docs, keys, digests))))
        rows = []
        for own_block, packed_numbers, key, gone, asked, settled in zip(
            bucket["block"], bucket["numbers"], keys, repeated, differing, bucket["settled"]
        ):
            numbers = from_planes(packed_numbers, np.int32).reshape(-1, 3)
            spans = joined_runs(numbers[gone]) if gone.any() else settled
            if spans or asked.any():
                rows.append((own_block, to_planes(numbers[asked]), key[asked].tobytes(), spans))
        return pd.DataFrame(rows, columns=["block", "numbers", "keys", "settled"])

    def differing_pieces(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame(columns=["block", "bucket", "docs", "numbers", "keys", "pieces", "settled"])
        ids, texts = ordered_block(block)
        keys = np.concatenate([np.frombuffer(b, dtype=np.uint64) for b in asked["keys"]])
        numbers = np.concatenate([from_planes(b, np.int32).reshape(-1, 3) for b in asked["numbers"]])
        order = np.argsort(keys)
        keys, numbers = keys[order], numbers[order]
        own_block, rows = int(block["block"].iloc[0]), []
        for bucket, part in by_bucket(bucket_of(keys, n)):
            pieces = b"".join(texts[i][offset : offset + number + length - 1] for i, offset, number in numbers[part].tolist())
            docs = to_planes(ids[numbers[part][:, 0]].astype(np.int64))
            rows.append((own_block, bucket, docs, to_planes(numbers[part]), keys[part].tobytes(), pieces, b""))
        settled = [np.frombuffer(b, dtype=np.int32).reshape(3, -1).T for b in asked["settled"] if b]
        if settled:
            rows.append((own_block, own_block, b"", b"", b"", b"", joined_runs(np.concatenate(settled))))
        return pd.DataFrame(rows, columns=["block", "bucket", "docs", "numbers", "keys", "pieces", "settled"])

    def repeated_windows(bucket: pd.DataFrame) -> pd.DataFrame:
        removed: list[list[tuple[int, int, int]]] = [[] for _ in range(len(bucket))]
        records = []
        columns = zip(bucket["docs"], bucket["numbers"], bucket["keys"], bucket["pieces"])
        for row, (docs, numbers, keys, pieces) in enumerate(columns):
            at = 0
            docs, keys = from_planes(docs, np.int64).tolist(), np.frombuffer(keys, dtype=np.uint64).tolist()
            for doc, (i, offset, number), key in zip(docs, from_planes(numbers, np.int32).reshape(-1, 3).tolist(), keys):
                size = number + length - 1
                records.append((doc, row, i, offset, number, key, pieces[at : at + size]))
                at += size
        records.sort(key=lambda r: r[:4])
        first_id: dict[bytes, int] = {}
        differing: dict[int, list[tuple]] = {}
        for record in records:
            doc, row, i, offset, number, key, piece = record
            if first_id.setdefault(piece, doc) < doc:
                removed[row].append((i, offset, number))
            else:
                differing.setdefault(key, []).append(record)
        left, size = [], 0
        for last, same in enumerate(differing.values(), 1 - len(differing)):
            if len(same) > 1:
                left += same
                size += sum(len(r[6]) for r in same)
            if left and (size >= sort_bytes or last == 0):
                for k, first, number in seen_earlier([r[6] for r in left], np.array([r[0] for r in left]), length):
                    removed[left[k][1]].append((left[k][2], left[k][3] + first, number))
                left, size = [], 0
        spans = [joined_runs(r) if r else settled for r, settled in zip(removed, bucket["settled"])]
        return pd.DataFrame({"block": bucket["block"], "spans": spans})

    def cut(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, texts = ordered_block(block)
        spans = [np.frombuffer(b, dtype=np.int32).reshape(3, -1) for b in found["spans"] if b]
        i, start, number = np.concatenate(spans, axis=1).astype(np.int64) if spans else np.zeros((3, 0), dtype=np.int64)
        order = np.lexsort((start, i))
        i, start, end = i[order], start[order], (start + number + length - 1)[order]
        bounds = np.searchsorted(i, np.arange(len(texts) + 1))
        out = []
        for doc, text, a, b in zip(ids.tolist(), texts, bounds[:-1], bounds[1:]):
            reach = np.maximum.accumulate(end[a:b])
            new = np.concatenate(([True], start[a + 1 : b] > reach[:-1])) if b > a else np.zeros(0, dtype=bool)
            froms = start[a:b][new].tolist()
            tos = reach[np.append(np.flatnonzero(new)[1:] - 1, b - a - 1)].tolist() if b > a else []
            kept = b"".join(text[x:y] for x, y in zip([0, *tos], [*froms, len(text)]))
            out.append((doc, len(text), len(text) - len(kept), len(froms), kept))
        return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    marks = (
        blocks.groupBy("block")
        .applyInPandas(distinct_hashes, "block int, bucket int, keys binary")
        .groupBy("bucket")
        .applyInPandas(mark_shared, "block int, bucket int, marks binary")
    )
    asked = (
        blocks.groupBy("block")
        .cogroup(marks.groupBy("block"))
        .applyInPandas(shared_digests, "block int, bucket int, docs binary, numbers binary, keys binary, digests binary, settled binary")
        .groupBy("bucket")
        .applyInPandas(settle_equal_pieces, "block int, numbers binary, keys binary, settled binary")
    )
    spans = (
        blocks.groupBy("block")
        .cogroup(asked.groupBy("block"))
        .applyInPandas(differing_pieces, "block int, bucket int, docs binary, numbers binary, keys binary, pieces binary, settled binary")
        .groupBy("bucket")
        .applyInPandas(repeated_windows, "block int, spans binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInPandas(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
        .select(F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
    )
