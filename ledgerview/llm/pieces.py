"""SentencePiece encoding of whole tables by suffix-array matching, and decoding.

Texts are cut into words wherever no vocabulary piece has the two neighbouring bytes, so
no piece can reach over a cut. The distinct words of a batch are joined to one text and its suffixes are sorted.
A binary search then finds all places of every vocabulary piece at once. These
edges, sorted by position, are all the ways to join neighbouring symbols, and the
words of the batch are joined along them in step: the best-scored edge of each word
first, until none is left.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerview.llm.repeated_spans import refine_buckets

SPACE = "▁"
NONE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in ascending byte order with their ids and ranks (0 is joined first). Spaces are plain ones."""

    pieces: np.ndarray
    above: np.ndarray  # what sorts after every text that begins with the piece
    lengths: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    texts: pa.Array  # by id; control pieces are empty
    cuts: np.ndarray  # by two neighbouring bytes: whether a word ends between them

    @property
    def longest(self) -> int:
        return self.pieces.dtype.itemsize - 1


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-pair model with byte fallback and no rewriting of characters.

    The default is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    names = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in plain}
    plain.sort(key=names.get)
    scores = np.array([model.get_score(i) for i in plain])
    texts = [names.get(i, b"") for i in range(size)]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    width = max(map(len, names.values())) + 1
    pieces = np.array([names[i] for i in plain], dtype=f"S{width}")
    cuts = np.ones((256, 256), dtype=bool)
    cuts[:, 0x80:0xC0] = False  # inside a character
    for name in names.values():
        cuts[list(name[:-1]), list(name[1:])] = False
    return Vocabulary(
        pieces=pieces,
        above=np.char.add(pieces, b"\xff").astype(pieces.dtype),  # no text holds this byte
        lengths=np.char.str_len(pieces),
        ids=np.array(plain, dtype=np.int32),
        ranks=np.unique(-scores, return_inverse=True)[1].astype(np.int64),
        byte_ids=np.array(byte_ids, dtype=np.int32),
        texts=pa.array(texts, pa.large_binary()),
        cuts=cuts.ravel(),
    )


class Edges:
    """All occurrences of vocabulary pieces in a text, sorted by position and length."""

    def __init__(self, data: bytes, vocabulary: Vocabulary):
        width = vocabulary.longest + 1
        suffixes = np.argsort(refine_buckets(np.frombuffer(data, dtype=np.uint8), width - 1))
        view = np.ndarray((len(data),), dtype=f"S{width}", buffer=data + bytes(width), strides=(1,))
        ordered = view[suffixes]
        low = np.searchsorted(ordered, vocabulary.pieces)
        count = np.searchsorted(ordered, vocabulary.above) - low
        piece = np.repeat(np.arange(len(count)), count)
        place = suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count - low, count)]
        keys = self.key(place, vocabulary.lengths[piece])
        order = np.argsort(keys)
        self.keys, self.pieces, self.longest = keys[order], piece[order], vocabulary.longest

    def key(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return start << 12 | length

    def find(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The piece that covers each stretch exactly, or -1."""
        if not len(self.keys):
            return np.full(len(start), -1)
        keys = self.key(start, np.minimum(end - start, self.longest + 1))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.pieces[at], -1)


def joined(start: np.ndarray, end: np.ndarray, word: np.ndarray, edges: Edges, ranks: np.ndarray) -> np.ndarray:
    """Join the symbols of all words and return the places where the final ones start.

    Symbols are given in order by start, end and word. Each round joins the
    best pair of every word, the leftmost among equals.
    """

    def value(i: np.ndarray) -> np.ndarray:
        after = np.minimum(i + 1, len(start) - 1)
        piece = edges.find(start[i], end[after])
        return np.where((after > i) & (word[after] == word[i]) & (piece >= 0), ranks[piece] << 40 | start[i], NONE)

    done = []
    values = value(np.arange(len(start)))
    while len(start):
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        best = np.minimum.reduceat(values, first)
        going = np.repeat(best < NONE, np.diff(np.append(first, len(start))))
        done.append(start[~going])
        start, end, word, values = start[going], end[going], word[going], values[going]
        if not len(start):
            break
        left = np.searchsorted(start, best[best < NONE] & ((1 << 40) - 1))
        end[left] = end[left + 1]
        kept = np.ones(len(start), dtype=bool)
        kept[left + 1] = False
        left = (np.cumsum(kept) - 1)[left]
        start, end, word, values = start[kept], end[kept], word[kept], values[kept]
        changed = np.zeros(len(start), dtype=bool)
        changed[left] = changed[np.maximum(left - 1, 0)] = True
        changed = np.flatnonzero(changed)
        values[changed] = value(changed)
    return np.sort(np.concatenate(done)) if done else start


def joined_long(start: list[int], end: int, edges: Edges, ranks: np.ndarray) -> list[int]:
    """The same for one very long word, with a queue of pairs instead of rounds."""
    n = len(start)
    ends = [*start[1:], end]
    after, before, queue = [*range(1, n), -1], [*range(-1, n - 1)], []

    def offer(lefts: list[int]) -> None:
        rights = [after[i] for i in lefts]
        found = edges.find(np.array([start[i] for i in lefts], dtype=int), np.array([ends[r] for r in rights], dtype=int))
        for i, r, piece in zip(lefts, rights, found.tolist()):
            if piece >= 0:
                heapq.heappush(queue, (int(ranks[piece]), i, ends[i], ends[r]))

    if n > 1:
        offer(list(range(n - 1)))
    while queue:
        _, i, middle, stop = heapq.heappop(queue)
        r = after[i]
        if ends[i] != middle or r < 0 or ends[r] != stop or before[i] == -2:
            continue  # one of the two symbols has changed since
        ends[i], after[i], before[r] = stop, after[r], -2
        if after[i] >= 0:
            before[after[i]] = i
        offer([k for k in (before[i], i) if k >= 0 and after[k] >= 0])
    return [s for s, b in zip(start, before) if b != -2]


def encode_words(words: list[str], vocabulary: Vocabulary, long: int = 200) -> list[bytes]:
    """The ids of each word as 32-bit numbers."""
    raw = [w.replace(SPACE, " ").encode() for w in words]
    data = b"\x00".join(raw) + b"\x00"
    text = np.frombuffer(data, dtype=np.uint8)
    edges = Edges(data, vocabulary)
    lengths = np.array([len(w) for w in raw])
    word_start = np.cumsum(lengths + 1) - lengths - 1
    inside = np.ones(len(text), dtype=bool)
    inside[word_start + lengths] = False
    start = np.flatnonzero(inside & ((text & 0xC0) != 0x80))
    word = np.searchsorted(word_start, start, side="right") - 1
    end = np.append(start[1:], 0)
    last = np.append(word[1:] != word[:-1], True)
    end[last] = (word_start + lengths)[word[last]]
    short = (lengths <= long)[word]
    parts = [joined(start[short], end[short], word[short], edges, vocabulary.ranks)]
    for w in np.flatnonzero(lengths > long):
        own = start[np.searchsorted(word, w) : np.searchsorted(word, w, side="right")]
        parts.append(np.array(joined_long(own.tolist(), int(word_start[w] + lengths[w]), edges, vocabulary.ranks)))
    start = np.sort(np.concatenate(parts))
    word = np.searchsorted(word_start, start, side="right") - 1
    end = np.append(start[1:], len(data))
    last = np.append(word[1:] != word[:-1], True)
    end[last] = (word_start + lengths)[word[last]]
    piece = edges.find(start, end)
    # A character outside the vocabulary is written as its bytes.
    size = np.where(piece >= 0, 1, end - start)
    symbol = np.repeat(np.arange(len(start)), size)
    place = start[symbol] + np.arange(len(symbol)) - np.repeat(np.cumsum(size) - size, size)
    ids = np.where(piece[symbol] >= 0, vocabulary.ids[piece[symbol]], vocabulary.byte_ids[text[place]]).astype(np.int32)
    cuts = np.searchsorted(word[symbol], np.arange(len(words) + 1))
    return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def encode_texts(texts: list[str], vocabulary: Vocabulary, known: dict[str, bytes], batch: int = 1 << 19) -> list[np.ndarray]:
    """The ids of each text. ``known`` keeps the words encoded so far."""
    raw = [f" {t.replace(SPACE, ' ')}".encode() if t else b"" for t in texts]
    ends = np.cumsum([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    if not len(data):
        return [np.empty(0, dtype=np.int32) for _ in texts]
    begins = np.append(True, vocabulary.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]])
    begins[ends[ends < len(data)]] = True
    starts = np.append(np.flatnonzero(begins), len(data))
    buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_utf8(), len(starts) - 1, buffers).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    new, size = [], 0
    for word in distinct:
        if word in known:
            continue
        new.append(word)
        size += len(word)
        if size >= batch:
            known.update(zip(new, encode_words(new, vocabulary)))
            new, size = [], 0
    if new:
        known.update(zip(new, encode_words(new, vocabulary)))
    found = pa.array([known[w] for w in distinct], pa.large_binary()).take(words.indices)
    _, places, ids = found.buffers()
    places = np.frombuffer(places, dtype=np.int64)[np.searchsorted(starts, np.append(0, ends))] // 4
    ids = np.frombuffer(ids, dtype=np.int32)
    return [ids[a:b] for a, b in zip(places[:-1].tolist(), places[1:].tolist())]


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a sequence of ids, without the space that encoding put in front."""
    if not len(ids):
        return ""
    raw = vocabulary.texts.take(pa.array(ids)).buffers()[2].to_pybytes()
    return raw.removeprefix(b" ").decode(errors="replace")


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, *, held_words: int = 500_000) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``decoded`` (the ids as text again) of every whole text.

    A null or empty text has no ids. The character U+2581 stands for a space in
    this vocabulary and is decoded as one. ``held_words`` bounds the encoded
    words that a task remembers. Repeated rows give repeated results; other columns
    are left out.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, bytes] = {}
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).to_numpy(dtype=np.int64)
            for _, rows in batch.groupby(np.cumsum(sizes) // (8 << 20), sort=False):
                ids = encode_texts([t or "" for t in rows["text"]], vocabulary, known)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(),
                    "ids": ids,
                    "n_ids": [len(i) for i in ids],
                    "decoded": [decode_ids(i, vocabulary) for i in ids],
                })
                if len(known) > held_words:
                    known = {}

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInPandas(
        encode, f"doc_id {kind}, ids array<int>, n_ids bigint, decoded string"
    )
