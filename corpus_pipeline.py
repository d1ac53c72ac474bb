"""Cleans a document corpus and encodes it for training.

``run`` applies the stages in order to the ``documents`` table of a data folder.
Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again before the next one starts, so a lost executor
costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbridge.llm import bpe, decontaminate, jaccard, secrets, toxicity
from logbridge.llm.corpus import documents, stored
from logbridge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove toxic documents, as learnt from the labelled ones."""
    labels = read_table(spark, data_dir, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.learn(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = jaccard.near_duplicate_groups(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document: (doc_id, ids)."""
    return bpe.encode(docs, bpe.rank_file(bpe.tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
