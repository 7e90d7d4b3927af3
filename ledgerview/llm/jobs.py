"""One job per corpus operation: ``job(spark, tables_dir) -> DataFrame``.

Each job reads whole tables from ``tables_dir`` (a folder of ``<table>.parquet``)
and returns one row per page, message or document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.llm.chat_roles import repair_chats
from ledgerview.llm.decontamination import find_contamination
from ledgerview.llm.fingerprints import fingerprint_documents
from ledgerview.llm.language_model import score_texts, train_language_model
from ledgerview.llm.main_text import extract_main_text
from ledgerview.llm.near_duplicates import near_duplicates
from ledgerview.llm.pieces import encode_documents, read_vocabulary
from ledgerview.llm.pseudonyms import pseudonymise
from ledgerview.llm.repeated_spans import remove_repeated_spans
from ledgerview.llm.text_quality import score_quality, train_quality
from ledgerview.llm.token_alignment import align_tokens, link_strength, read_tokenizers
from ledgerview.llm.toxicity import score_toxicity, train_toxicity
from ledgerview.session import new_work_folder

# The key of the pseudonyms, unless the session sets its own.
KEY_SETTING, SAMPLE_KEY = "spark.ledgerview.pseudonymKey", "not secret: set spark.ledgerview.pseudonymKey"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(folds: int, fold: int) -> F.Column:
    """Whether the checksum of a document's id puts it in the given fold."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with legal roles, as rendered messages in order."""
    return repair_chats(table(spark, tables_dir, "conversations"), shuffle_partitions(spark))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth of the labelled ones is held out of training."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train_toxicity(documents, labels.where(~held_out(5, 0)))
    return score_toxicity(documents, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def repeated_span_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it earlier documents already have, and a digest of the rest."""
    cut = remove_repeated_spans(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version of it, with their likeness."""
    return fingerprint_documents(table(spark, tables_dir, "documents"), shuffle_partitions(spark))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model trained on six sevenths of them."""
    documents = table(spark, tables_dir, "documents")
    scores = score_texts(documents, train_language_model(documents.where(~held_out(7, 2))))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), *(c for c in scores.columns if c != "doc_id"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_documents(table(spark, tables_dir, "documents"), read_vocabulary())


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document by its three-word shingles, and which one to keep."""
    classes = near_duplicates(table(spark, tables_dir, "documents"), width=3, percent=85)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark passages, with a digest of the items' ids."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the personal data in their texts replaced by pseudonyms."""
    return pseudonymise(table(spark, tables_dir, "documents"), spark.conf.get(KEY_SETTING, SAMPLE_KEY))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; good ones of two folds in three are trusted, no bad label is used."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train_quality(documents, labels.where(~held_out(3, 1) & (F.col("quality") == 1)))
    return score_quality(documents, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of the groups."""
    path = new_work_folder(spark, "aligned-tokens")
    align_tokens(table(spark, tables_dir, "documents"), read_tokenizers()).select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        F.size("first").cast("bigint").alias("n_groups"),
        F.size("first").cast("bigint").alias("n_links"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
        "first",
        "second",
    ).write.parquet(path)
    strength = link_strength(spark.read.parquet(path))
    return strength.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
