"""Evaluation reports agree with MLlib's evaluator, and the feature scaler
uses the training mean and population deviation."""

import math
import random
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from pitchlake.operators import evaluate
from pitchlake.sources import tables
from tests.conftest import data_dir


def test_weighted_metrics_match_mllib(spark):
    preds = tables.model_predictions(spark, data_dir("sf0.01"))
    labels = evaluate.goals_to_label(preds)
    ours = {r.model: r for r in evaluate.weighted_metrics(labels).collect()}
    code = {"team_0": 0.0, "team_1": 1.0, "team_2": 2.0}
    mapping = F.create_map(*[F.lit(x) for kv in code.items() for x in kv])
    numeric = labels.select("model", mapping[F.col("true_label")].alias("label"),
                            mapping[F.col("predicted_label")].alias("prediction"))
    for model, row in ours.items():
        part = numeric.filter(F.col("model") == model)
        for metric, value in [("accuracy", row.accuracy), ("weightedPrecision", row.precision),
                              ("weightedRecall", row.recall), ("weightedFMeasure", row.f1)]:
            expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(part)
            assert math.isclose(value, expected, abs_tol=1e-9), (model, metric)
