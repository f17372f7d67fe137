"""From raw documents to packed training sequences.

The stages run in order. Each one works on all documents that the one before has kept, and its
result is written to the shared work folder and read again, so a lost executor never costs more
than the stage at hand.

Null and empty texts are no reason to drop a document; they pass all stages and are packed as an
end mark. Of rows that repeat an id one is kept. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.encoding import vocabulary_path
from tenderlake.llm.line_duplicates import drop_duplicate_lines
from tenderlake.llm.near_duplicates import group_near_duplicates
from tenderlake.llm.packing import pack_documents, sequences
from tenderlake.llm.secret_scan import redact_secrets
from tenderlake.llm.toxicity import drop_toxic, learn_from_tables
from tenderlake.tables import read_table, written


def measured(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after a change of texts."""
    return documents.withColumn("n_chars", F.char_length("text").cast("long"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the table of labels finds toxic."""
    return drop_toxic(docs, learn_from_tables(docs, read_table(spark, sf_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus; documents without any other line go."""
    return measured(drop_duplicate_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id; those without an id all stay.

    Of rows that repeat an id one stays, so equal rows don't survive as copies of each other.
    """
    named = docs.where("doc_id is not null")
    kept = group_near_duplicates(named).where("component_id = doc_id").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts, wrapped ones included."""
    return measured(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return sequences(pack_documents(docs, vocabulary_path("word_bpe_49k.json")))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
