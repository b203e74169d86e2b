"""Mix sources of documents to target weights.

Every source gets a budget of words: sources share the mix by weight, none gets more
than `repeat` times what it has, and what that leaves over goes to the others by
weight. Within a source, documents are put into a random but repeatable order by a
hash of their id; distributed prefix sums of their sizes show where the budget ends.
Whole passes over the source come first, then documents up to the exact word at
which the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.ranking import join_null_safe, positions
from pitchlake.session import checkpointed

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (3, 1, 2)
SEED = 11
FEW_SOURCES = 100_000


def budgets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeat: int) -> DataFrame:
    """(source, source_size, target) for each source of `sizes` (source, size).

    Sources by code point, null last, take the weights in turn; together they get `share` times all words."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "nameless", F.col("source").isNull())
    order = (F.col("pos") - 1) % len(weights)
    totals = checkpointed(positions(totals, [], ["nameless", "source"]).select(
        "source", "source_size", (F.col("source_size") * repeat).alias("most"),
        F.element_at(F.array(*map(F.lit, weights)), (order + 1).cast("int")).alias("weight")))
    wanted = (totals.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, None
    while level != before:
        before, full = level, F.col("most") <= F.col("weight") * level
        held, open_weight = totals.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        level = max(level, (wanted - (held or 0)) / open_weight) if open_weight else level
    return totals.select("source", "source_size", F.least(
        F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
        repeat: int = 2) -> DataFrame:
    """(id, size, source_size, target, taken) for each row of `docs`, which has an id, source and text.

    size is the text's number of words (0 for null and empty texts), taken how many of them the mix holds, repeats
    counted. A null source is a source of its own. Repeated rows and ids count each by itself; an empty table gives none."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = checkpointed(docs.select(F.col(id_col).alias("id"), "source", words.alias("size")))
    targets = budgets(sizes, weights, share, repeat)
    if targets.count() <= FEW_SOURCES:
        targets = F.broadcast(targets)
    placed = positions(sizes.withColumn("place", F.xxhash64("id", F.lit(SEED))), ["source"], ["place", "id", "size"], "size")
    size, source_size = F.col("size"), F.greatest("source_size", F.lit(1))
    passes = F.floor(F.col("target") / source_size)
    rest = F.floor("target") - passes * source_size - (F.col("running_size") - size)
    return join_null_safe(placed, targets, ["source"]).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (passes * size + F.greatest(F.lit(0), F.least(size, rest))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: rows of `docs` (with its columns), each as often as it is taken; the last document of a source
    ends at the word where the budget does. Rows without words are not in the mix. Rows that repeat in every column
    share evenly what is taken of them."""
    keyed = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row"))
    taken = mix(keyed.select("key", "row.source", "row.text"), "key", **how).groupBy("key").agg(
        F.max("size").alias("held"), F.floor(F.avg("taken")).alias("taken")).where("taken > 0")
    held, wanted, left, text = F.col("held"), F.col("taken"), F.col("left"), F.col("row.text")
    copies = keyed.join(taken, "key").withColumn("left", F.explode(F.transform(
        F.sequence(F.lit(0), F.ceil(wanted / held) - 1), lambda i: F.least(held, wanted - i * held))))
    begun = F.array_join(F.slice(F.regexp_extract_all(
        text, F.lit("[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+"), F.lit(0)), 1, left.cast("int")), "")
    mixed = copies.withColumn("text", F.when(left == held, text).otherwise(begun))
    renewed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select([renewed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
