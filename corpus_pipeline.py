"""Prepare a document collection for training: filter, deduplicate, mix and tokenize.

Each stage takes the documents that the one before has kept and returns a
DataFrame, which is written as Parquet and read again for the next stage.  All
stages but the last return the columns of ``documents``.

Null and empty texts are dropped by the quality rules.  Every later stage
accepts them too: they count as equal texts without words, are never mixed in
for their words, and have no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiolab.config import checkpoint_dir, read_input, run_id
from regiolab.llm.bpe import encode_documents
from regiolab.llm.exact_copies import drop_exact_copies
from regiolab.llm.mixing import mix_documents
from regiolab.llm.near_copies import drop_near_copies
from regiolab.llm.quality import drop_low_quality


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word shingles."""
    return drop_near_copies(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids."""
    return encode_documents(docs).select("doc_id", "source", "token_ids")


STAGES = [
    ("quality rules", keep_quality),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("source mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; stages are stored below the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{run_id()}"
    docs = read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
