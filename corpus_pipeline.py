"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
``run`` writes as Parquet and reads again as the next stage's ``docs``.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import bpe, lines, mixing, neardup, outliers
from roadrisk.llm.jobs import tokenizer_file
from roadrisk.plans.staging import stage_table
from roadrisk.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the base rules and are no outliers in their
    language and source."""
    return outliers.accepted_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that they or earlier documents have before."""
    cut = lines.without_repeated_chunks(docs, removed=None)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.distinct_documents(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the source mix takes them."""
    return mixing.mix_documents(docs)


def token_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's byte-level BPE ids, packed as 32-bit integers."""
    encoded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "ids",
                          (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("token_encoding", token_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
