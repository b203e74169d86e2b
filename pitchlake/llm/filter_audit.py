"""What each of several text filters removes, alone and after the others, in every order.

Each document fails some of the filters; documents of a part of the corpus that fail the same ones are counted
together. A Gray-code walk then visits every set of active filters, switching one filter at a time: each cell of
documents knows how many active filters it fails, and leaves or joins the running survivors when that number
leaves or reaches zero. The survivors of all sets are kept, and any step of any order is a difference of two.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.session import checkpointed

SPACE = "[\\x20\\x09-\\x0D]+"
COUNTED = ["documents", "good", "toxic"]


def survivors(cells: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Documents that pass every filter of a set, for each set (a bit mask): one row of `counts` sums a set.
    cells[i] is the mask of the filters that the documents counted in counts[i] fail."""
    kept = np.zeros((2 ** filters, counts.shape[1]), np.int64)
    kept[0] = running = counts.sum(0)
    active, failing = 0, np.zeros(len(cells), np.int64)
    for step in range(1, 2 ** filters):
        switched = step & -step
        hit = (cells & switched) > 0
        was = failing == 0
        active ^= switched
        failing[hit] += 1 if active & switched else -1
        now = failing == 0
        running = running + counts[now & ~was].sum(0) - counts[was & ~now].sum(0)
        kept[active] = running
    return kept


def steps(kept: np.ndarray, filters: str) -> pd.DataFrame:
    """One row per order of the filters and step, from the survivors of all sets."""
    n, every = len(filters), 2 ** len(filters) - 1
    total = [0] * n
    for i in range(n):
        for active in range(every + 1):
            if not active >> i & 1:
                before = active.bit_count()
                orders = factorial(before) * factorial(n - 1 - before)
                total[i] += orders * int(kept[active, 0] - kept[active | 1 << i, 0])
    rows = []
    for order in permutations(range(n)):
        active = 0
        for step, i in enumerate(order, 1):
            removed = kept[active] - kept[active | 1 << i]
            alone = kept[every ^ 1 << i, 0] - kept[every, 0]
            active |= 1 << i
            fails = kept[0, 0] - kept[1 << i, 0]
            rows.append(("".join(filters[j] for j in order), step, kept[active, 0], removed[0], fails - removed[0],
                         alone, removed[1], removed[2], total[i]))
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


STEP_COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interactions(rows: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of `filters`, for each `part` of `rows`.

    `rows` has part, a boolean column for each letter of `filters` (true: the row fails it; null: it passes), and the
    booleans good and toxic. Only one row per part and set of failed filters is ever held together. No rows give none."""
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    cells = rows.groupBy("part", mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def walk(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        kept = survivors(held["mask"].to_numpy(np.int64), held[COUNTED].to_numpy(np.int64), len(filters))
        found = steps(kept, filters)
        found.insert(0, "part", key[0])
        return found

    return cells.groupBy("part").applyInPandas(walk, STEP_COLUMNS)


def text_failures() -> dict[str, Column]:
    """Filters on one text: A few words, B repeated words, C capitals, D signs of markup. `words` holds the text's words."""
    return {
        "A": F.size("words") < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, A to E, good, toxic) for each row of `docs` (doc_id, source, text), E being a copy of a text with a smaller id.

    Null texts are empty texts, a null source is the part ''. A null id is smaller than none, and rows with the same
    id are no copies of each other. Where `labels` (doc_id, quality, toxic) repeats an id, one mark of 1 is enough."""
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    marked = checkpointed(split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), *[
        fails.alias(name) for name, fails in text_failures().items()]))
    copied = marked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).where(
        "rows > 1").select("digest", "first")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return marked.join(copied, "digest", "left").withColumn(
        "E", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))).join(known, "doc_id", "left").select(
        "part", "A", "B", "C", "D", "E", "good", "toxic")


def filter_interactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five text filters interact on all documents, per source."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return filter_interactions(failed_filters(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")), "ABCDE")
