"""From raw documents to a tokenized training mix.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with
the same columns; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import bpe, mixing, secret_scan, simhash, toxicity
from pitchlake.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on `labels`, does not reject. Null and empty texts stay."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score(docs, model).where(F.col("toxic_chance") < toxicity.TOXIC_FROM).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group; of repeated rows one stays, and texts without words are copies."""
    keyed = docs.select("doc_id", F.struct("*").alias("row")).withColumn("key", F.xxhash64("row"))
    groups = simhash.near_duplicates(keyed.select("key", "row.text"), id_col="key")
    kept = groups.where("key = component_id").select("key").distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key", "doc_id"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    secrets = "_".join(["secrets", *docs.columns])  # longer than every column's name, so none has it
    found = secret_scan.find_secrets(docs, into=secrets).withColumn("text", secret_scan.redacted("text", secrets))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources mixed to their weights: documents repeat as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and token_ids of every row of the mix."""
    coded = bpe.encode(docs.select("doc_id", "source", "text"))
    return coded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each stage's result is written as Parquet to a new folder under the shared
    checkpoint folder, so a lost executor costs at most one stage."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
