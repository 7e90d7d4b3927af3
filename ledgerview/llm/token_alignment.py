"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers spell a text byte by byte, so the bytes of the tokens tell where each one
ends. Ends that both tokenizers have in common cut a text into groups, and the two tokens
that end there are linked.

No token reaches from a word into the space after it, so a task aligns a word once
and puts texts together from the words it knows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerview.llm.arrays import ArrayFolder
from ledgerview.session import new_work_folder

# Cuts a text only between a character that is not white space and a space, and leaves
# the white space at its end with the last word.
WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?:\s+\Z)?|\s+")
# Characters that stand for the bytes of a byte-level vocabulary: printable ones for
# themselves, the others in order from U+0100 on.
PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# What a token is in its group, kept in the two lowest digits beside its id, and the sign behind it.
FIRST, LAST_FIRST, SECOND, LAST_SECOND = range(4)
SIGNS = ",|,;"


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level vocabulary of the tokenizers library and a SentencePiece model with byte fallback."""

    vocabulary: str
    model: bytes

    def aligner(self) -> WordAligner:
        return WordAligner(self)


def read_tokenizers(vocabulary: str | None = None, model: str | None = None) -> TokenizerPair:
    """Read both files; by default from the folder that TOKENIZER_DIR names."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return TokenizerPair(text, file.read())


class Side:
    """One tokenizer's tokens by id: their bytes and how many these are."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = np.array([len(piece) for piece in pieces])

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())) == text


class WordAligner:
    """Aligns words and remembers them, up to about ``room`` bytes."""

    def __init__(self, pair: TokenizerPair, room: int = 64 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.first = Tokenizer.from_str(pair.vocabulary)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pair.model)
        bytes_of = {chr(b): b for b in PRINTABLE}
        bytes_of |= {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}
        entries = map(self.first.id_to_token, range(self.first.get_vocab_size()))
        self.first_side = Side([bytes(bytes_of.get(c, 0) for c in entry or "") for entry in entries])
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_side = Side([
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ])
        ids = range(max(len(self.first_side.pieces), len(self.second_side.pieces)))
        names = np.array([f"{i}{sign}".encode() for i in ids for sign in SIGNS])
        self.name_sizes = np.char.str_len(names)
        self.names = names.view(np.uint8).reshape(len(names), -1)  # filled up with zeros
        self.room = room
        self.forget()

    def forget(self) -> None:
        self.held = 0
        self.known: dict[str, int] = {}
        # The tokens of all known words, and where those of each word begin.
        self.tokens, self.begins = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def texts(self, texts: Iterable[str | None], batch: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, each with a space in front, and where those of each text begin.

        They come group by group, as ``4 * id`` plus what the token is in its group. A text
        that one of the tokenizers cannot spell has none.
        """
        if self.held > self.room:
            self.forget()
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        words = [*chain.from_iterable(split)]
        new, size = [], 0
        for word in set(words).difference(self.known):
            new.append(word)
            size += len(word)
            if size >= batch:
                self.learn(new)
                new, size = [], 0
        self.learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        begins = self.begins[numbers]
        sizes = self.begins[numbers + 1] - begins
        text_of = np.repeat(np.arange(len(split)), [*map(len, split)])
        sizes[np.isin(text_of, text_of[sizes == 0])] = 0
        ends = np.cumsum(sizes)
        tokens = self.tokens[np.arange(sizes.sum()) + np.repeat(begins - ends + sizes, sizes)]
        return tokens, np.concatenate(([0], ends))[np.searchsorted(text_of, np.arange(len(split) + 1))]

    def learn(self, words: list[str]) -> None:
        """Align words all at once; those that the tokens of either side don't spell get no tokens."""
        if not words:
            return
        # Many words at once are encoded faster as one text. White space at the end of a word would
        # join the next word's space, so such words stand alone.
        words = sorted(words, key=lambda word: word[-1].isspace())
        joined = len(words) - sum(word[-1].isspace() for word in words)
        texts = ["".join(words[at : min(at + 200, joined)]) for at in range(0, joined, 200)] + words[joined:]
        firsts = [e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        # The model puts the first space in front by itself.
        seconds = self.second.encode([text[1:] for text in texts], num_threads=1)
        first, second = (np.fromiter(chain.from_iterable(ids), dtype=np.int64) for ids in (firsts, seconds))
        raw = [word.encode() for word in words]
        whole = b"".join(raw)
        if not (self.first_side.spells(first, whole) and self.second_side.spells(second, whole)):
            if len(words) == 1:
                self.keep(words, np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64))
            else:
                self.learn(words[: len(words) // 2])
                self.learn(words[len(words) // 2 :])
            return
        first_ends, second_ends = np.cumsum(self.first_side.sizes[first]), np.cumsum(self.second_side.sizes[second])
        first_last, second_last = (
            np.isin(ends, others, assume_unique=True, kind="table")
            for ends, others in ((first_ends, second_ends), (second_ends, first_ends))
        )
        # A group's tokens of the first side come after all tokens of earlier groups, those of the second side behind them.
        first_upto, second_upto = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (first_last, second_last))
        tokens = np.empty(len(first) + len(second), dtype=np.int32)
        tokens[np.arange(len(first)) + second_upto[np.cumsum(first_last) - first_last]] = 4 * first + FIRST + first_last
        tokens[np.arange(len(second)) + first_upto[np.cumsum(second_last) - second_last + 1]] = 4 * second + SECOND + second_last
        word_ends = np.cumsum([*map(len, raw)])
        self.keep(words, tokens, sum(np.searchsorted(ends, word_ends, side="right") for ends in (first_ends, second_ends)))

    def keep(self, words: list[str], tokens: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.begins = np.concatenate((self.begins, ends + len(self.tokens)))
        self.tokens = np.concatenate((self.tokens, tokens))
        self.held += 200 * len(words) + 2 * sum(map(len, words)) + tokens.nbytes

    def groups(self, tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The groups of each text as text."""
        names, sizes = self.names[tokens], self.name_sizes[tokens]
        last = bounds[1:][np.diff(bounds) > 0] - 1
        sizes[last] -= 1
        names[last, sizes[last]] = 0  # no sign behind the last group
        places = np.concatenate(([0], np.cumsum(sizes)))[bounds]
        buffers = [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(names[names > 0])]
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).cast(pa.string())


def slices(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Cut rows into stretches whose texts have about ``size`` bytes together."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(total // size)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)])


def align_tokens(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """How the tokens of two tokenizers match in every whole text, with a space put in front of it.

    Returns ``doc_id``, the numbers of tokens ``n_first`` and ``n_second``, ``groups`` (the ids
    of each group as ``1,2|3``, groups separated by ``;``) and the linked tokens as the equally
    long arrays ``first`` and ``second``. A text that is null or empty, or that one of the
    tokenizers cannot spell (U+2581 is a space to SentencePiece), has no tokens and no groups.
    Special tokens in a text are plain text. Repeated rows give repeated results; other
    columns are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = pair.aligner()
        for batch in batches:
            for start, end in slices(batch.column("text")):
                rows = batch.slice(start, end - start)
                tokens, bounds = aligner.texts(rows.column("text").to_pylist())
                ids, kinds = tokens >> 2, tokens & 3
                n_first = np.diff(np.concatenate(([0], np.cumsum(kinds < SECOND)))[bounds])
                links = np.concatenate(([0], np.cumsum(kinds == LAST_FIRST)))[bounds].astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"),
                    "n_first": n_first,
                    "n_second": np.diff(bounds) - n_first,
                    "groups": aligner.groups(tokens, bounds),
                    "first": pa.ListArray.from_arrays(links, ids[kinds == LAST_FIRST]),
                    "second": pa.ListArray.from_arrays(links, ids[kinds == LAST_SECOND]),
                })

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_first bigint, n_second bigint, groups string, first array<int>, second array<int>"
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``first`` and ``second`` token are linked (``n``), and the most links of that second token (``best``)."""
    pairs = (
        aligned.select(F.explode(F.arrays_zip("first", "second")).alias("link"))
        .groupBy("link.first", "link.second")
        .agg(F.count("*").alias("n"))
    )
    # One row per token of the second vocabulary, so every executor can hold it.
    best = pairs.groupBy("second").agg(F.max("n").alias("best"))
    return pairs.join(F.broadcast(best), "second")


def link_strength(aligned: DataFrame, *, pairs_per_file: int = 4_000_000, links_per_row: int = 256) -> DataFrame:
    """The rows of ``aligned`` with ``n_best`` and ``count_sum`` over their links.

    ``n_best`` counts the links that are the most frequent one of their second token in
    the whole table, ties included; ``count_sum`` adds up how often each link occurs there.
    The counts are stored as sorted arrays in the shared folder and mapped by the tasks.
    ``aligned`` is read twice and should be a stored table. Tasks get a text's links in rows of
    ``links_per_row``, because Spark sends them a fixed number of rows at a time.
    """
    spark = aligned.sparkSession
    folder = new_work_folder(spark, "token-links")
    link_counts(aligned).select(
        (F.col("first").cast("bigint") * (1 << 32) + F.col("second")).alias("pair"), "n", (F.col("n") == F.col("best")).alias("best")
    ).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    store = ArrayFolder(f"{folder}/arrays")

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"pair": [], "n": [], "best": []}, dtype=np.int64), *batches])
        if len(rows):
            first = int(rows["pair"].iloc[0])
            # The lowest digit of a count tells whether it is the best one.
            store.save(f"pairs-{first}", rows["pair"].to_numpy(dtype=np.int64))
            store.save(f"counts-{first}", rows["n"].to_numpy(dtype=np.int64) * 2 + rows["best"].to_numpy(dtype=np.int64))
            yield pd.DataFrame({"first": [first]})

    parts = 1 + counts.count() // pairs_per_file
    files = counts.repartitionByRange(parts, "pair").sortWithinPartitions("pair").mapInPandas(save, "first bigint")
    starts = np.array(sorted(r["first"] for r in files.collect()), dtype=np.int64)  # one number per file

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [(store.load(f"pairs-{first}"), store.load(f"counts-{first}")) for first in starts]
        held = None  # the last text may go on in the next rows
        for rows in (batch.slice(at, 2_000) for batch in batches for at in range(0, len(batch), 2_000)):
            bounds = np.concatenate(([0], np.cumsum(rows.column("first").value_lengths().to_numpy())))
            links, second = (rows.column(side).flatten().to_numpy() for side in ("first", "second"))
            links, back = np.unique((links.astype(np.int64) << 32) + second, return_inverse=True)
            file = np.searchsorted(starts, links, side="right") - 1
            values = np.zeros(len(links), dtype=np.int64)
            for i in np.unique(file):
                pairs, numbers = arrays[i]
                values[file == i] = numbers[np.searchsorted(pairs, links[file == i])]
            found = values[back]
            sums = {name: np.diff(np.concatenate(([0], np.cumsum(part)))[bounds]) for name, part in (("n_best", found & 1), ("count_sum", found >> 1))}
            texts = pa.Table.from_batches([rows.drop_columns(["first", "second"])])
            for name, values in sums.items():
                texts = texts.append_column(name, pa.array(values))
            texts = texts if held is None else pa.concat_tables([held, texts])
            heads = np.flatnonzero(texts.column("row").to_numpy() == 0)
            sums = [np.add.reduceat(texts.column(name).to_numpy(), heads) for name in sums]
            texts = texts.take(heads)
            for name, values in zip(("n_best", "count_sum"), sums):
                texts = texts.set_column(texts.column_names.index(name), name, pa.array(values))
            yield from texts.slice(0, len(texts) - 1).drop_columns("row").to_batches()
            held = texts.slice(len(texts) - 1)
        if held is not None:
            yield from held.drop_columns("row").to_batches()

    kept = [f for f in aligned.schema.fields if f.name not in ("first", "second")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    last = F.greatest(F.ceil(F.size("first") / links_per_row) - 1, F.lit(0)).cast("int")
    rows = aligned.select("*", F.explode(F.sequence(F.lit(0), last)).alias("row")).select(
        *(F.when(F.col("row") == 0, F.col(f.name)).alias(f.name) for f in kept),
        "row",
        *(F.slice(side, F.col("row") * links_per_row + 1, F.lit(links_per_row)).alias(side) for side in ("first", "second")),
    )
    return rows.mapInArrow(look_up, f"{schema}, n_best bigint, count_sum bigint")
