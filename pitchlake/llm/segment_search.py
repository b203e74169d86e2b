"""Exact top-k inner products of integer vectors by segment statistics.

A vector is cut into equal segments, and each segment is known by its mean and
its deviation. These bound a distance from below: over a segment of n components
it is at least n times the squared differences of the means and of the deviations.
As these also give the exact norms, the same numbers bound the inner product from
above, by n times the product of the means plus that of the deviations. Bounds run from few segments to many; a vector leaves a query's list as
soon as its bound falls below the k-th best product found so far, and only the
survivors' products are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.blocks import matrix, merge, rank_blocks, usable

SEGMENTS = (1, 4, 16)
SCALE = 64


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the mean and the deviation, times the root of the segment's length; equal segments, but for the
    last ones when the length doesn't divide."""
    parts = [p for p in np.array_split(x, segments, axis=1) if p.shape[1]]
    root = np.sqrt([p.shape[1] for p in parts])
    return np.concatenate([np.stack([p.mean(1) for p in parts], 1) * root,
                           np.stack([p.std(1) for p in parts], 1) * root], 1)


def survivors(queries: list[np.ndarray], vectors: list[np.ndarray], least: np.ndarray) -> np.ndarray:
    """Queries x vectors: whether the pair's bound reaches the query's `least` product at every level. Each level only
    looks at vectors that some query still needs."""
    needed = np.ones((len(least), len(vectors[0])), bool)
    for of_queries, of_vectors in zip(queries, vectors, strict=True):
        some = np.flatnonzero(needed.any(0))
        needed[:, some] &= of_queries @ of_vectors[some].T >= least[:, None]
    return needed


def rank_integers(k: int, at_once: int = 128):
    """The k highest inner products of floor(SCALE * x) for each query of a block."""

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        queries, vectors = (np.floor(SCALE * matrix(x)) for x in (asked["query"], held["embedding"]))
        own, ids = asked["query_id"].to_numpy(), held["vec_id"].to_numpy()
        of_vectors = [statistics(vectors, s) for s in SEGMENTS]
        rows = []
        for start in range(0, len(queries), at_once):
            some, mine = queries[start:start + at_once], own[start:start + at_once]
            of_queries = [statistics(some, s) for s in SEGMENTS]
            # The vectors that look best at the middle level give a k-th best product which the others must reach.
            least = np.full(len(some), -np.inf)
            if len(ids) > k + 1:
                look = np.argpartition(-(of_queries[1] @ of_vectors[1].T), k, axis=1)[:, :k + 1]
                products = np.einsum("ij,ikj->ik", some, vectors[look])
                products[ids[look] == mine[:, None]] = -np.inf
                least = np.sort(products, axis=1)[:, 1]
            needed = survivors(of_queries, of_vectors, least - 1e-6 * (1 + np.abs(least)))
            needed &= ids != mine[:, None]
            column = np.flatnonzero(needed.any(0))
            products = np.where(needed[:, column], some @ vectors[column].T, -np.inf)
            if len(column) > k:
                last = np.partition(products, len(column) - k, axis=1)[:, [len(column) - k]]
                row, at = np.nonzero((products >= last) & np.isfinite(products))
            else:
                row, at = np.nonzero(np.isfinite(products))
            order = np.lexsort((at, -products[row, at], row))
            row, at = row[order], at[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, at = row[best], at[best]
            rows.append((mine[row], ids[column[at]], products[row, at]))
        query_id, vec_id, score = map(np.concatenate, zip(*rows, strict=True))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    return rank


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 10_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `queries` the k highest inner products with `vectors` (both
    vec_id and embedding) over integer components floor(64 * x), ties to the smaller vec_id. Exact while products stay
    below 2^53.

    A vector is not its own neighbour. Null vectors and those with a null or non-finite component take no part;
    vectors of different lengths aren't compared. Fewer than k candidates give fewer rows, empty tables none."""
    blocks = max(32, -(-vectors.count() // block))
    number = F.size("embedding").cast("long") * blocks
    held = vectors.where(usable("embedding")).withColumn(
        "block", number + F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = queries.where(usable("embedding")).withColumn(
        "block", F.explode(F.sequence(number, number + (blocks - 1))))
    return merge(rank_blocks(held, asked, rank_integers(k)), k).withColumn("score", F.col("score").cast("long"))


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every 20th vector with all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
