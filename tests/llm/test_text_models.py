"""Quality and toxicity on texts made up for the tests."""

import math
import random
import re

import pytest

from pitchlake.llm import quality, toxicity


@pytest.fixture(scope="module")
def texts():
    """Clean prose-like texts, junk with runs of signs or of one word, and texts that hold invented insults."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(3000)]
    out = []
    for i in range(900):
        some = rng.choices(words, k=rng.randint(30, 200))
        kind = ("clean", "junk", "toxic")[min(i % 5, 2)] if i % 5 < 3 else "clean"
        if kind == "junk":
            some = [w + "$$$" for w in some] if i % 2 else [w for w in some[:8] for _ in range(12)]
        if kind == "toxic":
            for _ in range(rng.randint(2, 5)):
                some.insert(rng.randrange(len(some)), rng.choice(["Zorgwit,", "blenkhead", "zorgwits"]))
        out.append((i, " ".join(some), int(kind != "junk"), int(kind == "toxic")))
    return out + [(900, None, None, None), (901, "", None, None)]


def test_quality_of_held_out_texts(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, text string, good int, toxic int").withColumnRenamed("good", "label")
    model = quality.train(rows.select("doc_id", "text"), rows.where("doc_id < 600").select("doc_id", "label"))
    found = quality.score(rows, model).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id >= 600 and r.label is not None]
    assert sum((r.score >= 0.3) == r.label for r in held_out) >= 0.98 * len(held_out)


def test_toxicity_of_held_out_texts(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, text string, severity int, toxic int")
    model = toxicity.train(rows, rows.where("doc_id < 600").select("doc_id", "toxic"))
    found = toxicity.score(rows, model).collect()
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    assert all(0 <= r.severity <= toxicity.GRADES - 1 for r in found)
    held_out = [r for r in found if r.doc_id >= 600]
    assert sum((r.toxic_chance >= toxicity.TOXIC_FROM) == bool(r.toxic) for r in held_out) >= 0.98 * len(held_out)


def test_scores_equal_a_plain_sum_of_weights(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, text string, label int, toxic int")
    marks = rows.where("doc_id < 600")
    tox, good = toxicity.train(rows, marks.select("doc_id", "toxic")), quality.train(rows, marks.select("doc_id", "label"))
    weights = good.weights(slice(None))
    for r in quality.score(toxicity.score(rows, tox), good).where("doc_id % 50 < 3").collect():
        words = {w.lower() for w in re.findall("[a-zA-Z]+", r.text or "")}
        total = sum(tox.weights.get(f, 0) for f in words | {w[:n] + "-" for w in words for n in (4, 5, 6) if len(w) > n})
        above = [1 / (1 + math.exp(cut - total)) for cut in tox.thresholds]
        assert r.toxic_chance == pytest.approx(above[0]) and r.severity == pytest.approx(sum(above))
        at = quality.places((r.text or "").encode())
        logit = weights[-1] + 30 * sum(weights[i] for i in at) / max(1, len(at))
        assert r.score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-5)


def test_a_clean_near_copy_keeps_no_toxic_label_out(spark):
    """Texts that share their telling words run with the same passage stay apart when their labels differ."""
    rows = [(i, "the same passage opens every text " + ("blenkhead" if i % 4 == 0 else "kindly"), int(i % 4 == 0))
            for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    groups = toxicity.labelled_features(docs, docs.select("doc_id", "toxic"), 1000).collect()
    assert {r.toxic for r in groups if "blenkhead" in r.features} == {1}
    assert {r.toxic for r in groups if "kindly" in r.features} == {0}


def test_models_without_labels(spark, texts):
    rows = spark.createDataFrame(texts[:3], "doc_id long, text string, label int, toxic int")
    none = rows.where("doc_id < 0")
    assert {r.score for r in quality.score(rows, quality.train(rows, none)).collect()} == {0.5}
    assert all(r.toxic_chance < 1e-6 for r in toxicity.score(rows, toxicity.train(rows, none)).collect())
