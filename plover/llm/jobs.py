"""Jobs over a folder of input tables, one function per job: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import (
    minhash, packing, pieces, quality, repeats, resampling, search, secrets, simhash, tokenfiles, toxicity, whitening,
)
from plover.llm.tokens import tokenizer_path
from plover.tables import new_run_dir, read_table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the largest inner products for every 50th vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", search.quantized(F.col("embedding")).alias("vector"))
    return search.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once 200-byte strings that occur twice are removed."""
    return repeats.removal_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path())


def subword_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Subword ids of each document with merge-dropout, checked to decode to its text."""
    return pieces.segment(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept."""
    return quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files below the shared folder and list what they hold."""
    path = new_run_dir(spark, "tokens")
    tokenfiles.write(read_table(spark, folder, "documents"), path, tokenizer_path())
    return tokenfiles.read(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=4, most_bits=4)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by pattern and by character models."""
    return secrets.scan_documents(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from confirmed toxic and unlabelled ones."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to good ones."""
    return resampling.resample_by_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in terms of their 16 strongest components, fitted to the distinct vectors."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"))
    return whitening.whiten(vectors)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of each document by the Jaccard similarity of its shingles."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
