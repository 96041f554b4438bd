"""The text operators applied to stored tables.

Each job is a function of ``(spark, data_dir)`` over the tables ``documents``,
``labels``, ``benchmark`` and ``embeddings`` of a data folder.  Tokenizer files
are taken from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from . import (bpe, codes, fingerprint, lines, mixing, neardup, neighbours, outliers, packed,
               quality, resample)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary and
    decoded again: token count and digests of ids and decoded bytes."""
    return bpe.encoding_digests(read_table(spark, data_dir, "documents"),
                                tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids written to bit-packed files in ``doc_id`` order and
    read back: position in the whole sequence, length and checksum."""
    path = run_dir(spark, "token-files")
    packed.write_token_files(read_table(spark, data_dir, "documents"), path,
                             tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packed.token_positions(spark, path)


def outlier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text counts and whether it is kept: enough words, few
    repeated runs, and no outlier among its language and source."""
    return outliers.judge_documents(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a classifier trained on the labels."""
    return quality.score_documents(read_table(spark, data_dir, "documents"),
                                   read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every
    document, with its source's size and target."""
    return mixing.mix_sizes(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how
    alike the fingerprints are."""
    return fingerprint.fingerprint_edits(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their runs of three words."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that it or an earlier document has before."""
    return lines.without_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four code bytes, with its error and the codebooks' digest."""
    return codes.compress(read_table(spark, data_dir, "embeddings"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark texts."""
    return resample.resample(read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return neighbours.top_neighbours(read_table(spark, data_dir, "embeddings"),
                                     F.col("vec_id") % 20 == 0)
