"""Text quality by logistic regression over hashed word n-grams.

Words and signs are hashed; one that repeats either of the two before it becomes a
mark of its own, so runs of one word look alike whatever the word is. Single words and
pairs of neighbours are counted in `2**HASH_BITS` places. The model is trained with
follow-the-regularised-leader updates, which leave the weights of rare n-grams at
zero, and a text's score is the sparse dot product of its n-gram shares with the
weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_BITS = 18
SCALE = 30.0
WORDS = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")
REPEATED = zlib.crc32(b"\0repeated")


def places(text: bytes) -> np.ndarray:
    """Hash places of all n-grams of one whole text, repeats included."""
    words = np.fromiter(map(zlib.crc32, WORDS.findall(text)), np.uint64)
    again = np.zeros(len(words), bool)
    for back in (1, 2):
        again[back:] |= words[back:] == words[:-back]
    words[again] = REPEATED
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    pairs ^= pairs >> np.uint64(29)
    return (np.concatenate([words, pairs]) & np.uint64(2**HASH_BITS - 1)).astype(np.int32)


class QualityModel:
    """Weights and bias, trained one text at a time."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.3, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(2**HASH_BITS + 1), np.zeros(2**HASH_BITS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], rounds: int = 3) -> QualityModel:
        """Follow-the-regularised-leader updates over (places, shares) of each text, in a fixed shuffled order."""
        bias = 2**HASH_BITS
        for turn in range(rounds):
            for i in np.random.default_rng(turn).permutation(len(texts)):
                at, share = texts[i]
                at, x = np.append(at, bias), np.append(share, 1.0)
                w = self.weights(at)
                g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
                self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
                self.n[at] += g * g
        return self


def shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places of a text's n-grams and their scaled shares."""
    found, counts = np.unique(places(text), return_counts=True)
    return found, SCALE * counts / max(1, counts.sum())


def labelled_shares(docs: DataFrame, labels: DataFrame, most: int) -> list:
    """(label, places, shares) of at most `most` labelled texts, chosen by a hash of doc_id. If labels of one id differ,
    the smallest counts."""
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shares(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "label": batch["label"].cast(pa.int32()),
                                   "places": pa.array([p for p, _ in found], pa.list_(pa.int32())),
                                   "shares": pa.array([s.astype(np.float32) for _, s in found],
                                                      pa.list_(pa.float32()))})

    rows = texts.mapInArrow(prepared, "doc_id long, label int, places array<int>, shares array<float>").toArrow()
    rows = rows.sort_by("doc_id")
    return [(y, p.values.to_numpy(), s.values.to_numpy().astype(np.float64)) for y, p, s in zip(
        rows["label"].to_pylist(), rows["places"], rows["shares"], strict=True)]


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> QualityModel:
    """Fit on at most `most` rows of `labels` (doc_id, label 0 or 1) whose text is in `docs`. Without any the model
    scores everything 0.5."""
    rows = labelled_shares(docs, labels, most)
    return QualityModel().fit([(p, s) for _, p, s in rows], [y for y, _, _ in rows])


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """Add `into`, the probability (0 to 1) that a whole text has label 1. Null and empty texts get the score of a text
    without n-grams; repeated rows are scored each by itself."""
    weights = model.weights(slice(None)).astype(np.float32)
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        w = sent.value
        means = [w[p].mean(dtype=np.float64) if len(p := places(t or b"")) else 0.0
                 for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(1 / (1 + np.exp(-np.clip(SCALE * np.array(means) + w[-1], -35, 35))), pa.float64())

    return docs.withColumn(into, of(text_col))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, chosen by a hash of the id, is kept for testing."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0")
    model = train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
