"""Prepare a training corpus from the ``documents`` table, stage by stage.

Toxic documents go, one document of each near-duplicate class stays, documents with
benchmark passages go, personal data is replaced by pseudonyms, and the texts that
are left are encoded. Ids should be unique: rows that share an id stay or go together,
and rows without one are never removed. Each stage is written as Parquet in the shared checkpoint
folder and read again by the next, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.llm.decontamination import find_contamination
from ledgerview.llm.jobs import KEY_SETTING, SAMPLE_KEY, table
from ledgerview.llm.near_duplicates import near_duplicates
from ledgerview.llm.pieces import encode_documents, read_vocabulary
from ledgerview.llm.pseudonyms import pseudonymise
from ledgerview.llm.toxicity import score_toxicity, train_toxicity
from ledgerview.session import new_work_folder


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier, trained on the labelled ones, accepts."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return without(docs, score_toxicity(docs, model).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return without(docs, near_duplicates(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return without(docs, find_contamination(docs, table(spark, sf_dir, "benchmark")).where("n_hit > 0"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with pseudonyms for personal data and the new length of each text."""
    changed = pseudonymise(docs, spark.conf.get(KEY_SETTING, SAMPLE_KEY))
    return changed.withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    return encode_documents(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables and return the encoded corpus."""
    folder = new_work_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
