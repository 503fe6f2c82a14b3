"""From raw documents to packed training sequences: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm import credentials, line_dedup, packing, quality, simhash
from dinerlytics.llm.words import read_vocabulary
from dinerlytics.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that a model of the quality labels rejects."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes lines that stand in an earlier document, and documents of which nothing remains."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    emptied = (F.size("removed") > 0) & (F.trim(F.coalesce("text", F.lit(""))) == "")
    return cleaned.where(~emptied).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=4, radius=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts a mask in place of passwords, keys and the parts that belong to them."""
    return credentials.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 tokens."""
    return packing.pack_examples(docs, read_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents. The stages' tables stay in a new folder below the shared one."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
