"""Evaluation of goal predictions.

Every report reads a predictions table (match_id, model, goals_1, goals_2,
pred_1, pred_2), so it can judge any model, including ones trained elsewhere.
Each report is one pass of partial aggregation over the predictions: the
threshold sweeps are conditional counts (one aggregate per threshold), not an
explode of every row, and the per-class reports are derived from the at most
nine confusion cells per model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.core import LABELS, margin_label
from pitchlake.sources import tables

MARGIN_THRESHOLDS = [round(k / 10, 1) for k in range(7)]
DRAW_THRESHOLDS = [round(k * 5 / 100, 2) for k in range(21)]


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _stack(df: DataFrame, keys: list[str], entries: list[tuple], names: list[str]) -> DataFrame:
    """Turn one wide row per key into one row per entry (a small unpivot)."""
    arr = F.array(*[F.struct(*[v.alias(n) for v, n in zip(e, names)]) for e in entries])
    return df.select(*keys, F.inline(arr))


# ------------------------------------------------------------ margin accuracy


def margin_accuracy(preds: DataFrame, thresholds: list[float] = MARGIN_THRESHOLDS) -> DataFrame:
    """Winner accuracy and bet count where |pred_1 - pred_2| >= t, per t.

    The predicted winner is home if pred_1 > pred_2, else away; a true draw is
    never right. No counted rows gives accuracy 0 and 0 bets.
    """
    gap = F.abs(F.col("pred_1") - F.col("pred_2"))
    correct = F.when(F.col("pred_1") > F.col("pred_2"), F.col("goals_1") > F.col("goals_2")).otherwise(
        F.col("goals_1") < F.col("goals_2"))
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(gap >= t).alias(f"n{i}"), F.count_if((gap >= t) & correct).alias(f"c{i}")]
    wide = preds.groupBy("model").agg(*aggs)
    entries = [(F.lit(float(t)), _ratio(F.col(f"c{i}"), F.col(f"n{i}")), F.col(f"n{i}"))
               for i, t in enumerate(thresholds)]
    return _stack(wide, ["model"], entries, ["threshold", "accuracy", "bets"])


def margin_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return margin_accuracy(tables.model_predictions(spark, tables_dir))


# Reference SQL (DuckDB)
MARGIN_ACCURACY_SQL = """
WITH t AS (SELECT range / 10.0 AS threshold FROM range(0, 7)),
j AS (SELECT p.model, t.threshold, abs(p.pred_1 - p.pred_2) >= t.threshold AS counted,
             CASE WHEN p.pred_1 > p.pred_2 THEN p.goals_1 > p.goals_2 ELSE p.goals_1 < p.goals_2 END AS correct
      FROM model_predictions p, t)
SELECT model, threshold,
       CASE WHEN count(*) FILTER (WHERE counted) > 0
            THEN (count(*) FILTER (WHERE counted AND correct)) / (count(*) FILTER (WHERE counted))
            ELSE 0.0 END AS accuracy,
       CAST(count(*) FILTER (WHERE counted) AS BIGINT) AS bets
FROM j GROUP BY model, threshold
"""


# -------------------------------------------------------------------- labels


def goals_to_label(preds: DataFrame, t: float = 0.4, threshold_truth: bool = False) -> DataFrame:
    """Predicted label with a draw margin t; true label with no margin, or with
    the same one if `threshold_truth`."""
    margin = t if threshold_truth else 0.0
    return preds.select(
        "model", "match_id",
        margin_label("pred_1", "pred_2", t).alias("predicted_label"),
        margin_label(F.col("goals_1").cast("double"), F.col("goals_2").cast("double"), margin).alias("true_label"),
    )


def goals_to_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goals_to_label(tables.model_predictions(spark, tables_dir))


_LABEL_CASE = """CASE WHEN {a} > {b} + {t} THEN 'team_1' WHEN {a} + {t} < {b} THEN 'team_2' ELSE 'team_0' END"""

# Reference SQL (DuckDB)
GOALS_TO_LABEL_SQL = f"""
SELECT model, match_id,
       {_LABEL_CASE.format(a='pred_1', b='pred_2', t='0.4')} AS predicted_label,
       {_LABEL_CASE.format(a='goals_1', b='goals_2', t='0')} AS true_label
FROM model_predictions
"""


def decisive_accuracy(labels: DataFrame) -> DataFrame:
    """Accuracy and count over all rows and over rows not predicted a draw."""
    right = F.col("predicted_label") == F.col("true_label")
    decisive = F.col("predicted_label") != "team_0"
    wide = labels.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(right).alias("c"),
        F.count_if(decisive).alias("nd"), F.count_if(decisive & right).alias("cd"))
    entries = [
        (F.lit(False), _ratio(F.col("c"), F.col("n")), F.col("n")),
        (F.lit(True), _ratio(F.col("cd"), F.col("nd")), F.col("nd")),
    ]
    return _stack(wide, ["model"], entries, ["skip_draws", "accuracy", "count"])


def decisive_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisive_accuracy(goals_to_label_job(spark, tables_dir))


# Reference SQL (DuckDB)
DECISIVE_ACCURACY_SQL = f"""
WITH l AS ({GOALS_TO_LABEL_SQL}),
s AS (SELECT model, false AS skip_draws, predicted_label = true_label AS ok FROM l
      UNION ALL SELECT model, true, predicted_label = true_label FROM l WHERE predicted_label <> 'team_0'),
k AS (SELECT DISTINCT model FROM l),
g AS (SELECT k.model, b.skip_draws FROM k, (VALUES (false), (true)) b(skip_draws))
SELECT g.model, g.skip_draws,
       CASE WHEN count(s.ok) > 0 THEN count(*) FILTER (WHERE s.ok) / count(s.ok) ELSE 0.0 END AS accuracy,
       CAST(count(s.ok) AS BIGINT) AS count
FROM g LEFT JOIN s ON g.model = s.model AND g.skip_draws = s.skip_draws
GROUP BY g.model, g.skip_draws
"""


def regression_metrics(preds: DataFrame) -> DataFrame:
    """MAE, MSE, RMSE and R2 averaged over the two goal targets, per model."""
    aggs = []
    for k in (1, 2):
        y, p = F.col(f"goals_{k}").cast("double"), F.col(f"pred_{k}")
        aggs += [F.avg(F.abs(y - p)).alias(f"mae{k}"), F.avg((y - p) * (y - p)).alias(f"mse{k}"),
                 F.sum((y - p) * (y - p)).alias(f"sse{k}"), F.var_pop(y).alias(f"var{k}"),
                 F.count(y).alias(f"n{k}")]
    wide = preds.groupBy("model").agg(*aggs)

    def r2(k):
        sst = F.col(f"var{k}") * F.col(f"n{k}")
        return F.when(sst > 0, 1 - F.col(f"sse{k}") / sst)

    mse = (F.col("mse1") + F.col("mse2")) / 2
    return wide.select(
        "model", ((F.col("mae1") + F.col("mae2")) / 2).alias("mae"), mse.alias("mse"),
        F.sqrt(mse).alias("rmse"), ((r2(1) + r2(2)) / 2).alias("r2"))


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression_metrics(tables.model_predictions(spark, tables_dir))


# Reference SQL (DuckDB)
REGRESSION_METRICS_SQL = """
WITH s AS (
  SELECT model,
         avg(abs(goals_1 - pred_1)) AS mae1, avg(abs(goals_2 - pred_2)) AS mae2,
         avg((goals_1 - pred_1) ^ 2) AS mse1, avg((goals_2 - pred_2) ^ 2) AS mse2,
         sum((goals_1 - pred_1) ^ 2) AS sse1, sum((goals_2 - pred_2) ^ 2) AS sse2,
         var_pop(goals_1) * count(*) AS sst1, var_pop(goals_2) * count(*) AS sst2
  FROM model_predictions GROUP BY model)
SELECT model, (mae1 + mae2) / 2 AS mae, (mse1 + mse2) / 2 AS mse, sqrt((mse1 + mse2) / 2) AS rmse,
       ((CASE WHEN sst1 > 0 THEN 1 - sse1 / sst1 END) + (CASE WHEN sst2 > 0 THEN 1 - sse2 / sst2 END)) / 2 AS r2
FROM s
"""


def best_draw_threshold(preds: DataFrame, thresholds: list[float] = DRAW_THRESHOLDS) -> DataFrame:
    """The smallest draw margin with the best label accuracy, per model.

    The margin is applied to the true goals as well (so at 1.0 a one-goal win
    counts as a draw), matching how the search was originally run.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    g1, g2 = F.col("goals_1").cast("double"), F.col("goals_2").cast("double")
    for i, t in enumerate(thresholds):
        agree = margin_label("pred_1", "pred_2", t) == margin_label(g1, g2, t)
        aggs.append(F.count_if(agree).alias(f"c{i}"))
    wide = preds.groupBy("model").agg(*aggs)
    best = F.greatest(*[F.struct(F.col(f"c{i}").alias("c"), F.lit(-i).alias("neg_i"),
                                 F.lit(float(t)).alias("t")) for i, t in enumerate(thresholds)])
    return wide.select("model", best.alias("b"), "n").select(
        "model", F.col("b.t").alias("threshold"), _ratio(F.col("b.c"), F.col("n")).alias("accuracy"))


def best_draw_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_draw_threshold(tables.model_predictions(spark, tables_dir))


# Reference SQL (DuckDB)
BEST_DRAW_THRESHOLD_SQL = f"""
WITH t AS (SELECT range * 5 / 100.0 AS threshold FROM range(0, 21)),
j AS (SELECT p.model, t.threshold,
             {_LABEL_CASE.format(a='p.pred_1', b='p.pred_2', t='t.threshold')} =
             {_LABEL_CASE.format(a='p.goals_1', b='p.goals_2', t='t.threshold')} AS ok
      FROM model_predictions p, t),
a AS (SELECT model, threshold, count(*) FILTER (WHERE ok) / count(*) AS accuracy FROM j GROUP BY model, threshold),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY accuracy DESC, threshold) AS rk FROM a)
SELECT model, threshold, accuracy FROM r WHERE rk = 1
"""


# ------------------------------------------------------- confusion and report


def confusion_matrix(labels: DataFrame) -> DataFrame:
    """Counts per (true, predicted) label pair, all nine pairs per model."""
    counts = labels.groupBy("model", "true_label", "predicted_label").agg(
        F.count(F.lit(1)).alias("count"))
    names = F.array(*[F.lit(x) for x in LABELS])
    grid = labels.select("model").distinct().select(
        "model", F.explode(names).alias("true_label")).select(
        "model", "true_label", F.explode(names).alias("predicted_label"))
    return grid.join(counts, ["model", "true_label", "predicted_label"], "left").select(
        "model", "true_label", "predicted_label", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(goals_to_label_job(spark, tables_dir))


_LABELS_VALUES = "(VALUES ('team_0'), ('team_1'), ('team_2'))"

# Reference SQL (DuckDB)
CONFUSION_MATRIX_SQL = f"""
WITH l AS ({GOALS_TO_LABEL_SQL}),
g AS (SELECT m.model, a.x AS true_label, b.x AS predicted_label
      FROM (SELECT DISTINCT model FROM l) m, {_LABELS_VALUES} a(x), {_LABELS_VALUES} b(x))
SELECT g.model, g.true_label, g.predicted_label, CAST(count(l.match_id) AS BIGINT) AS count
FROM g LEFT JOIN l ON g.model = l.model AND g.true_label = l.true_label AND g.predicted_label = l.predicted_label
GROUP BY g.model, g.true_label, g.predicted_label
"""


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per model and class (zero-safe)."""
    tp = confusion.filter(F.col("true_label") == F.col("predicted_label")).select(
        "model", F.col("true_label").alias("label"), F.col("count").alias("tp"))
    predicted = confusion.groupBy("model", F.col("predicted_label").alias("label")).agg(
        F.sum("count").alias("pred_n"))
    actual = confusion.groupBy("model", F.col("true_label").alias("label")).agg(
        F.sum("count").alias("support"))
    joined = tp.join(predicted, ["model", "label"]).join(actual, ["model", "label"])
    p = _ratio(F.col("tp"), F.col("pred_n"))
    r = _ratio(F.col("tp"), F.col("support"))
    return joined.select("model", "label", p.alias("precision"), r.alias("recall"),
                         "support").withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    ).select("model", "label", "precision", "recall", "f1", F.col("support").cast("long"))


def _summary(per_class: DataFrame) -> DataFrame:
    total = F.sum("support")
    return per_class.groupBy("model").agg(
        total.alias("n"),
        (F.sum(F.col("recall") * F.col("support"))).alias("correct"),
        F.avg("precision").alias("macro_p"), F.avg("recall").alias("macro_r"), F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("w_p"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("w_r"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("w_f1"),
    ).withColumn("accuracy", _ratio(F.col("correct"), F.col("n")))


def classification_report(labels: DataFrame) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    per_class = per_class_metrics(confusion_matrix(labels))
    s = _summary(per_class)
    n = F.col("n").cast("long")
    extra = _stack(s, ["model"], [
        (F.lit("accuracy"), F.col("accuracy"), F.col("accuracy"), F.col("accuracy"), n),
        (F.lit("macro avg"), F.col("macro_p"), F.col("macro_r"), F.col("macro_f1"), n),
        (F.lit("weighted avg"), F.col("w_p"), F.col("w_r"), F.col("w_f1"), n),
    ], ["label", "precision", "recall", "f1", "support"])
    return per_class.unionByName(extra)


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(goals_to_label_job(spark, tables_dir))


def weighted_metrics(labels: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per model."""
    s = _summary(per_class_metrics(confusion_matrix(labels)))
    return s.select("model", "accuracy", F.col("w_p").alias("precision"),
                    F.col("w_r").alias("recall"), F.col("w_f1").alias("f1"))


def weighted_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_metrics(goals_to_label_job(spark, tables_dir))


_PER_CLASS_SQL = f"""
c AS ({CONFUSION_MATRIX_SQL}),
pc AS (
  SELECT model, x AS label,
         sum(count) FILTER (WHERE true_label = x AND predicted_label = x) AS tp,
         sum(count) FILTER (WHERE predicted_label = x) AS pred_n,
         sum(count) FILTER (WHERE true_label = x) AS support
  FROM c, {_LABELS_VALUES} v(x) GROUP BY model, x),
m AS (SELECT model, label, CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support FROM pc),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0.0 END AS f1 FROM m),
s AS (SELECT model, sum(support) AS n, sum(recall * support) / sum(support) AS accuracy,
             avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
             sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
             sum(f1 * support) / sum(support) AS wf
      FROM f GROUP BY model)
"""

# Reference SQL (DuckDB)
CLASSIFICATION_REPORT_SQL = f"""
WITH {_PER_CLASS_SQL}
SELECT model, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT model, 'accuracy', accuracy, accuracy, accuracy, CAST(n AS BIGINT) FROM s
UNION ALL SELECT model, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM s
UNION ALL SELECT model, 'weighted avg', wp, wr, wf, CAST(n AS BIGINT) FROM s
"""

# Reference SQL (DuckDB)
WEIGHTED_METRICS_SQL = f"""
WITH {_PER_CLASS_SQL}
SELECT model, accuracy, wp AS precision, wr AS recall, wf AS f1 FROM s
"""


# ------------------------------------------------------ distribution tables


def goal_distribution(preds: DataFrame, width: float = 0.5) -> DataFrame:
    """Histogram and Gaussian kernel density of true and predicted home goals.

    Bandwidth h = s * n^(-1/5) (s the sample deviation). Values are first
    reduced to (value, count) pairs, so integer goals cost one row per value;
    each distinct value then adds its kernel weight to every bin centre inside
    the task (an in-stage generate with partial aggregation), so nothing is
    paired across rows and no group is gathered in one place.
    """
    series = F.array(
        F.struct(F.lit("true").alias("series"), F.col("goals_1").cast("double").alias("v")),
        F.struct(F.lit("pred").alias("series"), F.col("pred_1").alias("v")),
    )
    values = preds.select("model", F.inline(series)).filter(F.col("v").isNotNull())
    weighted = values.groupBy("model", "series", "v").agg(F.count(F.lit(1)).alias("w"))
    stats = values.groupBy("model", "series").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.floor(F.col("v") / width)).cast("int").alias("max_bin"),
        F.stddev_samp("v").alias("sd"),
    ).withColumn("h", F.when(F.col("sd") > 0, F.col("sd") * F.pow(F.col("n"), -0.2)))
    bins = F.sequence(F.lit(0), F.col("max_bin"))
    kernel = F.transform(
        bins,
        lambda k: F.struct(k.alias("bin"), (F.exp(-F.pow(((k * width + width / 2) - F.col("v")) / F.col("h"), 2) / 2)
                                            / (F.col("h") * math.sqrt(2 * math.pi))).alias("k")),
    )
    # Two rows for each model.
    of_series = F.broadcast(stats.select("model", "series", "max_bin", "h", "n"))
    contrib = weighted.join(of_series, ["model", "series"]).filter(
        F.col("h").isNotNull()).select("model", "series", "w", "n", "v", F.inline(kernel))
    density = contrib.groupBy("model", "series", "bin").agg(
        (F.sum(F.col("w") * F.col("k")) / F.first("n")).alias("density"))
    counts = weighted.groupBy("model", "series", F.floor(F.col("v") / width).cast("int").alias("bin")).agg(
        F.sum("w").alias("count"))
    grid = stats.select("model", "series", "h", F.explode(bins).alias("bin"))
    return grid.join(counts, ["model", "series", "bin"], "left").join(
        density, ["model", "series", "bin"], "left").select(
        "model", "series", F.col("bin").cast("int"), (F.col("bin") * width).alias("lo"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.when(F.col("h").isNotNull(), F.coalesce("density", F.lit(0.0))).alias("density"))


def goal_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goal_distribution(tables.model_predictions(spark, tables_dir))


# Reference SQL (DuckDB)
GOAL_DISTRIBUTION_SQL = """
WITH v AS (SELECT model, 'true' AS series, CAST(goals_1 AS DOUBLE) AS v FROM model_predictions
           UNION ALL SELECT model, 'pred', pred_1 FROM model_predictions),
s AS (SELECT model, series, count(v) AS n, stddev_samp(v) AS sd,
             CAST(max(floor(v / 0.5)) AS INTEGER) AS max_bin FROM v GROUP BY model, series),
g AS (SELECT s.*, b.range AS bin, CASE WHEN sd > 0 THEN sd * pow(n, -0.2) END AS h
      FROM s, range(0, 100000) b WHERE b.range <= s.max_bin),
d AS (SELECT g.model, g.series, g.bin, g.h,
             count(*) FILTER (WHERE floor(v.v / 0.5) = g.bin) AS cnt,
             avg(exp(-pow(((g.bin * 0.5 + 0.25) - v.v) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) AS density
      FROM g JOIN v ON g.model = v.model AND g.series = v.series
      GROUP BY g.model, g.series, g.bin, g.h)
SELECT model, series, CAST(bin AS INTEGER) AS bin, bin * 0.5 AS lo, CAST(cnt AS BIGINT) AS count,
       CASE WHEN h IS NOT NULL THEN density END AS density
FROM d
"""


def true_vs_predicted(preds: DataFrame, cell: float = 0.25) -> DataFrame:
    """Counts of true home goals against predicted home goals binned by `cell`."""
    return preds.groupBy(
        "model", F.col("goals_1").alias("true_goals"),
        (F.floor(F.col("pred_1") / cell) * cell).alias("pred_lo"),
    ).agg(F.count(F.lit(1)).alias("count"))


def true_vs_predicted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return true_vs_predicted(tables.model_predictions(spark, tables_dir))


# Reference SQL (DuckDB)
TRUE_VS_PREDICTED_SQL = """
SELECT model, goals_1 AS true_goals, floor(pred_1 / 0.25) * 0.25 AS pred_lo, CAST(count(*) AS BIGINT) AS count
FROM model_predictions GROUP BY model, goals_1, floor(pred_1 / 0.25) * 0.25
"""
