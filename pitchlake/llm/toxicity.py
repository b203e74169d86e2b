"""Toxicity by cumulative-link ordinal regression over words and word beginnings.

A text has grades 0 (clean) to `GRADES - 1`. One weight per feature is shared by
all grades; ordered thresholds turn the weighted sum s into the probabilities
P(grade > k) = logistic(s - threshold k). The expected severity is their sum.

Features are the distinct lower-cased words of the whole text and their beginnings,
which catch inflected forms. Only features that labelled texts show to go with
toxicity, or against it, get a weight, so long clean texts do not add up to a high score.

Labels only say whether a text is toxic. Toxic texts are therefore graded by how many
features they hold that speak for toxicity, so severity mostly tells how much of that
a text holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.session import checkpointed

GRADES = 4
# A text counts as toxic from this chance on: one clear insult in a long text is enough.
TOXIC_FROM = 0.2
BEGINNINGS = (4, 5, 6)
WORDS = re.compile(r"[^\W\d_]+")


def features(text: str) -> set[str]:
    """Distinct words of a text, and the beginnings of longer words, marked by a hyphen."""
    words = set(WORDS.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


class ToxicityModel:
    """Shared feature weights and ordered thresholds."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def exceed(self, text: str) -> np.ndarray:
        """P(grade > k) for k = 0 .. GRADES - 2."""
        total = sum(map(self.weights.__getitem__, self.weights.keys() & features(text)))
        return logistic(total - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def signature(text: str) -> int:
    """The smallest hash of any three neighbouring words: near copies mostly share it, other texts do not."""
    words = text.lower().split()
    return min((zlib.crc32(" ".join(run).encode()) for run in zip(words, words[1:], words[2:], strict=False)),
               default=zlib.crc32(text.encode()))


def grades(found: list[set[str]], toxic: np.ndarray, telling: dict[str, bool]) -> np.ndarray:
    """Grades of labelled texts: 0 if clean; toxic ones by how many features they hold that speak for toxicity, cut
    into equal shares."""
    counts = np.array([sum(telling[f] for f in some) for some in found], float)
    cuts = np.quantile(counts[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, counts, side="left"), 0)


def fit(found: list[set[str]], toxic: list[int], telling: dict[str, bool], steps: int = 600, rate: float = 0.1,
        l2: float = 1e-5) -> ToxicityModel:
    """Fit thresholds and the weights of `telling` features (true: speaks for toxicity) by gradient steps on the
    likelihood. `found` holds those of each text. Without toxic texts nothing is ever toxic."""
    label = np.array(toxic, np.int64)
    if not label.any():
        return ToxicityModel({}, np.full(GRADES - 1, 35.0))
    grade = grades(found, label, telling)
    number = {f: i for i, f in enumerate(telling)}
    held = [[number[f] for f in some] for some in found]
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    column = np.array([i for h in held for i in h], np.int64)
    # Parameters: weights, the first threshold, and the logarithms of the steps between thresholds.
    theta = np.concatenate([np.zeros(len(number)), [2.0], np.zeros(GRADES - 2)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gaps = np.exp(theta[len(number) + 1:])
        cut = theta[len(number)] + np.concatenate([[0], np.cumsum(gaps)])
        total = np.bincount(row, theta[column], len(held))
        # P(grade = k) = P(> k-1) - P(> k); its logarithm's slope in the score and in the two thresholds around it.
        p = np.concatenate([np.ones((len(held), 1)), logistic(total[:, None] - cut), np.zeros((len(held), 1))], 1)
        slope = p * (1 - p)
        line = np.arange(len(held))
        chance = np.maximum(p[line, grade] - p[line, grade + 1], 1e-12)
        low, high = slope[line, grade] / chance, slope[line, grade + 1] / chance
        by_cut = np.bincount(grade, low, GRADES + 1)[1:GRADES] - np.bincount(grade + 1, high, GRADES + 1)[1:GRADES]
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([-np.bincount(column, (low - high)[row], len(number)), [later[0]],
                                   later[1:] * gaps]) / len(held)
        gradient[:len(number)] += l2 * theta[:len(number)]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        theta -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    cut = theta[len(number)] + np.concatenate([[0], np.cumsum(np.exp(theta[len(number) + 1:]))])
    return ToxicityModel(dict(zip(number, theta.tolist(), strict=False)), cut)


def labelled_features(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(signature, toxic, features) of at most `most` labelled texts, a quarter of them toxic if there are so many; one
    text of each group of near copies with the same label. If labels of one id differ, it is toxic."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(most // 4).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(most - most // 4))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [t or "" for t in batch["text"].to_pylist()]
            yield pa.record_batch({"toxic": batch["toxic"].cast(pa.int32()),
                                   "signature": pa.array(map(signature, held), pa.int64()),
                                   "features": pa.array([sorted(features(t)) for t in held], pa.list_(pa.string()))})

    rows = texts.mapInArrow(prepared, "toxic int, signature long, features array<string>")
    return rows.groupBy("signature", "toxic").agg(F.max("features").alias("features"))


def train(docs: DataFrame, labels: DataFrame, most: int = 8_000, clear: float = 25.0) -> ToxicityModel:
    """Fit on at most `most` texts of `docs` that `labels` (doc_id, toxic 0 or 1) marks, chosen by a hash of doc_id.

    A feature gets a weight if its share of toxic texts differs clearly from that of all texts: by a likelihood ratio
    over `clear`. Texts stay on the executors; only these features of each text reach the driver."""
    rows = checkpointed(labelled_features(docs, labels, most))
    texts, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return fit([], [], {})
    share = toxic / texts
    single = rows.select("signature", "toxic", F.explode("features").alias("feature"))
    a, b = F.col("toxic_texts"), F.col("clean_texts")
    ratio = sum(2 * F.when(n > 0, n * F.log(n / (a + b) / of)).otherwise(0) for n, of in ((a, share), (b, 1 - share)) if of)
    telling = checkpointed(single.groupBy("feature").agg(
        F.sum("toxic").alias("toxic_texts"), F.sum(1 - F.col("toxic")).alias("clean_texts")).where(ratio > clear).select(
        "feature", (a > share * (a + b)).alias("speaks_for")))
    held = rows.select("signature", "toxic").join(single.join(telling, "feature").groupBy("signature", "toxic").agg(
        F.collect_list("feature").alias("found")), ["signature", "toxic"], "left").orderBy("signature", "toxic").toArrow()
    return fit([set(found or ()) for found in held["found"].to_pylist()], held["toxic"].to_pylist(),
               dict(sorted(map(tuple, telling.collect()))))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add `severity` (expected grade, 0 to GRADES - 1) and `toxic_chance` (that the grade is above 0) of each whole
    text. Null and empty texts are scored like a text without any known feature, repeated rows each by itself."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def exceed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([sent.value.exceed(t or "").tolist() for t in batch.to_pylist()], pa.list_(pa.float64()))

    scored = docs.withColumn("toxic_chance", exceed(text_col))
    return scored.withColumn("severity", F.aggregate("toxic_chance", F.lit(0.0), lambda a, x: a + x)).withColumn(
        "toxic_chance", F.col("toxic_chance")[0])


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= TOXIC_FROM).alias("toxic"))
