"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is cut into windows of neighbouring words. A document can hold a
window only if it holds the window's rarest word, so documents are joined with
that word alone. Its place in the window then gives the place the window would
have in the document, and only places within the text are compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.session import checkpoint_root

SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and all non-ASCII characters, A-Z as a-z."""
    plain = F.translate(
        text, string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + " " * len(SEPARATORS)
    )
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def sized(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``most_rows`` short rows; else joins shuffle it."""
    return F.broadcast(table) if table.count() <= most_rows else table


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``item_id`` and each of its windows as text; an item of fewer words is one window."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.array_join(F.slice("words", F.col("start"), F.lit(length)), " ").alias("window")
    )


def rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """``window``, its number of words, and its word that documents hold least often, with its offset."""
    placed = windows.select("window").distinct().select("window", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    vocabulary = placed.select("word").distinct().checkpoint()
    counts = (
        documents.select(F.explode(words_of(F.col("text"))).alias("word"))
        .join(sized(vocabulary), "word")
        .groupBy("word")
        .count()
    )
    # A word that no document holds has no count, and its windows drop out here.
    missing = placed.join(counts, "word", "left").groupBy("window").agg(
        F.count("*").cast("int").alias("n"),
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rarest"),
    )
    return missing.where("rarest.count > 0").select("window", "n", "rarest.word", "rarest.offset")


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, length: int = 10) -> DataFrame:
    """Which words of each document stand in benchmark passages of ``length`` words.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` and ``items`` (the ids, sorted as strings, of items with such a
    window). Null texts have no words, and an item without words matches nothing. Null
    item ids are not listed; items with equal ids are one. Repeated documents give
    repeated rows. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    windows = item_windows(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"), length).checkpoint()
    prefixes = rarest_words(windows, documents).checkpoint()
    words = words_of(F.col("text"))
    places = (
        documents.select("doc_id", F.posexplode(words).alias("at", "word"))
        .join(sized(prefixes), "word")
        .select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "n", "window")
        .where("start >= 0")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set(F.struct("start", "n", "window")).alias("places"))
    )
    no_places = F.array().cast("array<struct<start:int,n:int,window:string>>")

    def compared(held: Column) -> Column:
        """The number of words and the places that hold their window, for a document's words."""
        same = F.filter(
            F.coalesce("places", no_places),
            lambda p: (p["start"] + p["n"] <= F.size(held))
            & (F.array_join(F.slice(held, p["start"] + 1, p["n"]), " ") == p["window"]),
        )
        return F.struct(F.size(held).alias("n_words"), F.array_sort(same).alias("hits"))

    # The words are passed through a one-element array, so that they are split once per document.
    checked = (
        documents.join(places, documents["doc_id"].eqNullSafe(places["id"]), "left")
        .select("doc_id", F.inline(F.transform(F.array(words), compared)))
        .checkpoint()
    )
    # Hits are sorted by start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total")),
        lambda s, h: F.struct(
            F.greatest(s["reach"], h["start"] + h["n"]).alias("reach"),
            (s["total"] + F.greatest(F.lit(0), h["start"] + h["n"] - F.greatest(s["reach"], h["start"]))).alias("total"),
        ),
        lambda s: s["total"],
    )
    found = checked.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        covered.cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["window"]))).alias("windows"),
    )
    # Documents with the same passages share their list of items.
    lists = found.where(F.size("windows") > 0).select(F.sha2(F.array_join("windows", "\n"), 256).alias("key"), "windows")
    items = (
        lists.groupBy("key").agg(F.first("windows").alias("windows"))
        .select("key", F.explode("windows").alias("window"))
        .join(sized(windows), "window")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    none = F.array().cast("array<string>")
    # Clean documents need no list; joined, they would all meet under one key.
    clean = found.where(F.size("windows") == 0).select("doc_id", "n_words", "n_hit", none.alias("items"))
    hit = (
        found.where(F.size("windows") > 0)
        .withColumn("key", F.sha2(F.array_join("windows", "\n"), 256))
        .join(items, "key", "left")
        .select("doc_id", "n_words", "n_hit", F.coalesce("items", none).alias("items"))
    )
    return clean.union(hit).select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), "items")
