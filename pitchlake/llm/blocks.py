"""Exact ranking of stated queries against all vectors, block by block.

Vectors lie in blocks of bounded size and each query goes to the blocks it has to
see. A task ranks the queries of one block against its vectors and returns at most
`k` rows for each; the rankings of a query's blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANKED = "query_id long, vec_id long, score double"


def usable(vector: Column | str) -> Column:
    """Whether a vector has components and all of them are finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """List column of equally long vectors as a matrix of doubles."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id; `own` is left out. `ids` ascend."""
    if len(scores) > k + 1:
        least = np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    places = places[ids[places] != own]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def merge(ranked: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query over all its blocks, with `rank` from 1. A query has at most k rows a block."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def once(rows: pa.Table, by: str) -> pa.Table:
    """Rows by id; of rows that repeat an id the first counts."""
    rows = rows.sort_by(by)
    ids = rows[by].to_numpy()
    return rows.filter(pa.array(np.diff(ids, prepend=ids[0] - 1) != 0))


def rank_blocks(vectors: DataFrame, queries: DataFrame, rank: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Apply `rank` to the queries (query_id, query) and the vectors (vec_id, embedding) of each block; both inputs have
    the columns block, vec_id and embedding. A block's vectors have one length."""

    def ranked(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return rank(once(asked, "query_id"), once(held, "vec_id"))

    return queries.select("block", "vec_id", "embedding").toDF("to", "query_id", "query").groupBy("to").cogroup(
        vectors.select("block", "vec_id", "embedding").groupBy("block")).applyInArrow(ranked, RANKED)
