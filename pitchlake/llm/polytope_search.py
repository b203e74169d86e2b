"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by pseudo-random rotations (random signs and a fast Hadamard
transform, three times) and falls into the cell of the signed axis it lies nearest
to. Every table has its own rotation. A query looks into the cells of its `probes`
nearest signed axes in every table; all vectors found there are ranked by their
exact inner product. A cell that holds many vectors is dealt out to several blocks,
and the query goes to each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.blocks import best, matrix, merge, rank_blocks, usable
from pitchlake.session import checkpointed

SEED = 7


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number `table` of each row, after padding to a power of two."""
    size = 1 << (x.shape[1] - 1).bit_length()
    y = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng([SEED, table, size]).choice([-1.0, 1.0], (3, size))
    for turn in signs:
        y, half = y * turn, 1
        while half < size:
            y = y.reshape(len(x), -1, 2, half)
            y = np.concatenate([y[:, :, :1] + y[:, :, 1:], y[:, :, :1] - y[:, :, 1:]], 2).reshape(len(x), size)
            half *= 2
        y /= np.sqrt(size)
    return y


def nearest_axes(x: np.ndarray, tables: int, count: int) -> np.ndarray:
    """For each row and table the numbers of the `count` nearest signed axes: rows x tables x count."""
    out = []
    for table in range(tables):
        y = rotate(x, table)
        signed = np.concatenate([y, -y], 1)
        out.append(np.argsort(-signed, axis=1, kind="stable")[:, :count] + table * signed.shape[1])
    return np.stack(out, 1)


def axes(tables: int, count: int):
    """Column function: the numbers of a vector's `count` nearest signed axes of every table, or of all its axes if it
    has fewer. Vectors of one batch may differ in length."""

    @F.arrow_udf("array<int>")
    def of(vectors: pa.Array) -> pa.Array:
        sizes, out = vectors.value_lengths().to_numpy(), [None] * len(vectors)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            found = nearest_axes(matrix(pa.chunked_array([vectors.take(pa.array(same))])), tables, count)
            for i, numbers in zip(same, found.reshape(len(same), -1).astype(np.int32), strict=True):
                out[i] = numbers
        return pa.array(out, pa.list_(pa.int32()))

    return of


def rank_products(k: int):
    """The k highest inner products for each query of a block."""

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        queries, vectors = matrix(asked["query"]), matrix(held["embedding"])
        own, ids = asked["query_id"].to_numpy(), held["vec_id"].to_numpy()
        rows = []
        for i, query in enumerate(queries):
            # Equal vectors must tie, whatever order a product over the whole matrix adds in.
            found = best(np.round(vectors @ query, 12), ids, own[i], k)
            rows.append((np.full(len(found), own[i]), ids[found], (vectors[found] * query).sum(1)))
        query_id, vec_id, score = map(np.concatenate, zip(*rows, strict=True))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    return rank


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 8, probes: int = 16,
            block: int = 500) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `queries` the k vectors with the highest inner product found
    among `vectors` (both vec_id and embedding), nearest first, ties to the smaller vec_id.

    More tables and probes find more of the true neighbours and cost in proportion. A query that finds fewer than k
    looks into all cells of one table, which together hold every vector. A vector is not its own neighbour. Vectors that are null, zero, or
    hold a null or non-finite component take no part; vectors of different lengths aren't compared."""

    def taking_part(df: DataFrame) -> DataFrame:
        return df.where(usable("embedding") & F.exists("embedding", lambda x: x != 0))

    def cell(axis):
        return F.size("embedding").cast("long") * 2**32 + axis

    held = taking_part(vectors).select("vec_id", "embedding", F.explode(axes(tables, 1)("embedding")).alias("axis"))
    held = held.withColumn("cell", cell(F.col("axis")))
    # One row for each table and signed axis: at most tables x 4 x the vectors' length.
    parts = F.broadcast(held.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts")))
    held = held.join(parts, "cell").withColumn(
        "block", F.col("cell") * 2**20 + F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def found(asked: DataFrame) -> DataFrame:
        asked = asked.withColumn("cell", cell(F.col("axis"))).join(parts, "cell").withColumn(
            "block", F.explode(F.sequence(F.col("cell") * 2**20, F.col("cell") * 2**20 + F.col("parts") - 1)))
        return merge(rank_blocks(held, asked, rank_products(k)).distinct(), k)

    asked = taking_part(queries).select("vec_id", "embedding")
    near = checkpointed(found(asked.withColumn("axis", F.explode(axes(tables, probes)("embedding")))))
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    rest = asked.join(full, "vec_id", "left_anti")
    first_table = F.expr("sequence(0, 2 * cast(pow(2, ceil(log2(size(embedding)))) as int) - 1)")
    everywhere = found(rest.withColumn("axis", F.explode(first_table)))
    return near.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(everywhere)


def nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
