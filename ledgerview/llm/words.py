"""Hashes of the words and word shingles of many texts at once, in numpy.

A word is a run of bytes other than the ASCII white-space bytes; the letters
A to Z count as a to z. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


STEP = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd 64-bit constant."""
    out = np.full(n, STEP, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_chunks(texts: Sequence[str | None], size: int = 1 << 17) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about ``size`` bytes: (index of the first, the texts as UTF-8).

    Bounds the arrays built per run; a longer text forms a run of its own.
    Null counts as empty.
    """
    first, held, room = 0, [], size
    for i, text in enumerate(texts):
        raw = text.encode() if isinstance(text, str) else b""
        if held and len(raw) > room:
            yield first, held
            first, held, room = i, [], size
        held.append(raw)
        room -= len(raw)
    if held:
        yield first, held


def word_hashes(texts: list[bytes], prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of every word of all texts in order, and where each text's words begin.

    Returns the words' hashes, one more array per entry of ``prefixes`` with the
    hash of each word's first so many bytes (of the whole word if it is shorter),
    and last the bounds: one entry more than there are texts.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    inside = ~SPACES[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside))))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return *[np.zeros(0, dtype=np.uint64)] * (1 + len(prefixes)), bounds
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    codes = BYTE_CODES[LOWER[data[inside]]] * powers(int(lengths.max()))[place]
    hashes = [mix(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))]
    for n in prefixes:
        taken = np.minimum(lengths, n)
        cut = np.column_stack((firsts, firsts + taken)).ravel()
        sums = np.add.reduceat(np.append(codes, np.uint64(0)), cut)[::2]
        hashes.append(mix(sums + taken.astype(np.uint64)))
    return *hashes, bounds


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter sequence is one shingle, none has none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for factor, k in zip(mix(powers(width + 1)[1:]) | np.uint64(1), range(width)):
        total += words[k : len(words) - width + 1 + k] * factor
    return mix(total + np.uint64(width))
