"""Token counts of a corpus for every context limit.

Documents are counted by encoded length. Running sums over that exact histogram
answer, for any limit, how many documents fit, which quantile the limit is, and how
many tokens remain when longer documents are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.ranking import positions
from pitchlake.llm.bpe import encode
from pitchlake.session import checkpointed


def length_histogram(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(length, documents): how many whole texts have each number of tokens; null and empty texts have none."""
    return encode(docs.select("text"), path=path).groupBy(F.size("token_ids").cast("long").alias("length")).agg(
        F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row for each length of the histogram, taken as a context limit.

    documents_over and tokens_over are suffix sums over longer documents; share_within is the part of the documents
    that fit, so a quantile q is the first limit with share_within >= q; tokens_kept counts the corpus with longer
    documents cut. For a limit L between two lengths, tokens_kept is the lower one's plus documents_over for each
    token between. An empty histogram gives no rows."""
    counted = checkpointed(histogram.withColumn("tokens", F.col("length") * F.col("documents")))
    all_documents, all_tokens = map(F.lit, counted.agg(F.sum("documents"), F.sum("tokens")).first())
    running = positions(counted, [], ["length"], ["documents", "tokens"])
    over = all_documents - F.col("running_documents")
    return running.select(
        F.col("length").alias("context_limit"), "documents", over.alias("documents_over"),
        (all_tokens - F.col("running_tokens")).alias("tokens_over"),
        (F.col("running_documents") / all_documents).alias("share_within"),
        (F.col("running_tokens") + F.col("length") * over).alias("tokens_kept"))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, quantile and cut totals of all documents at every length that occurs."""
    return context_limits(length_histogram(spark.read.parquet(f"{tables_dir}/documents.parquet")))
