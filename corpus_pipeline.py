"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept, and its result is
written before the next one starts, so a stage can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.llm import packing, repeats, secrets, simhash, toxicity
from plover.llm.tokens import tokenizer_path
from plover.tables import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, width=4, most_bits=4)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that occur more than once."""
    return repeats.remove_repeats(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets masked."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' pieces in training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    work = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
