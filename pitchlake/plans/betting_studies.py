"""Studies built on settled bets: which matches to bet on, what leaving out the worst leagues gains, and what bets
on predicted winners would have earned after tax."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.core import outcome
from pitchlake.operators import betting
from pitchlake.operators.cleaning import filter_matches, null_invalid_odds
from pitchlake.operators.evaluate import MARGIN_THRESHOLDS
from pitchlake.operators.matches import MATCHES_SQL, matches
from pitchlake.session import checkpointed
from pitchlake.sources import tables
from pitchlake.sources.tables import MAIN_ODDS

WORST = 3
TAX = 0.12


def filter_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches with a home price from 1 to 3, without the leagues that most markets lose in."""
    found = null_invalid_odds(matches(spark, tables_dir), MAIN_ODDS).select(
        "match_id", "season", "league", outcome("goals_1", "goals_2").alias("winner"), *MAIN_ODDS)
    worst = betting.worst_league_votes_job(spark, tables_dir).limit(WORST)
    return filter_matches(found, "bet_1", 1.0, 3.0, excluded_leagues=worst).select(*found.columns)


# Reference SQL (DuckDB)
FILTER_MATCHES_SQL = f"""
WITH m AS ({MATCHES_SQL}),
worst AS (SELECT league FROM ({betting.WORST_LEAGUE_VOTES_SQL}) ORDER BY votes DESC, league LIMIT 3)
SELECT match_id, season, league,
       CAST(CASE WHEN goals_1 > goals_2 THEN 1 WHEN goals_1 = goals_2 THEN 0 WHEN goals_1 < goals_2 THEN 2 END
            AS INTEGER) AS winner,
       {', '.join(f'CASE WHEN {c} > 0 THEN {c} END AS {c}' for c in MAIN_ODDS)}
FROM m WHERE bet_1 BETWEEN 1.0 AND 3.0 AND (league IS NULL OR league NOT IN (SELECT league FROM worst))
"""


def league_band_profit_after_exclusion(bets: DataFrame, worst: int = WORST) -> DataFrame:
    """Per market, count and mean profit of the bets in its best band, with and without the `worst` leagues that are
    among the least profitable of most markets. Bets without a league always stay."""
    bands = checkpointed(betting.best_odds_band(bets))
    votes = betting.worst_league_votes(betting.worst_leagues(betting.league_band_profit(bets, bands)))
    left_out = votes.limit(worst).select("league", F.lit(True).alias("left_out"))
    in_band = bets.join(F.broadcast(bands.select("market", "start_odds", "end_odds")), "market").where(
        F.col("odds").between(F.col("start_odds"), F.col("end_odds")))
    cents, kept = F.round(F.col("profit") * 100).cast("long"), F.col("left_out").isNull()
    sums = in_band.join(F.broadcast(left_out), "league", "left").groupBy("market").agg(
        F.count(F.lit(1)).alias("bets_before"), F.sum(cents).alias("all_cents"),
        F.count_if(kept).alias("bets_after"), F.sum(F.when(kept, cents)).alias("kept_cents"))
    return sums.select(
        "market", "bets_before", (F.col("all_cents") / 100 / F.col("bets_before")).alias("profit_before"), "bets_after",
        F.when(F.col("bets_after") > 0, F.col("kept_cents") / 100 / F.col("bets_after")).alias("profit_after")).withColumn(
        "gain", F.col("profit_after") - F.col("profit_before"))


def league_band_profit_after_exclusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league_band_profit_after_exclusion(checkpointed(betting.settle_result_bets_job(spark, tables_dir)))


# Reference SQL (DuckDB)
LEAGUE_BAND_PROFIT_AFTER_EXCLUSION_SQL = f"""
WITH bets AS ({betting.SETTLE_RESULT_BETS_SQL}),
worst AS (SELECT league FROM ({betting.WORST_LEAGUE_VOTES_SQL}) ORDER BY votes DESC, league LIMIT 3),
inside AS (SELECT b.market, b.profit, b.league IS NULL OR b.league NOT IN (SELECT league FROM worst) AS kept
           FROM bets b JOIN ({betting.BEST_ODDS_BAND_SQL}) d
           ON b.market = d.market AND b.odds BETWEEN d.start_odds AND d.end_odds)
SELECT market, count(*) AS bets_before, avg(profit) AS profit_before, count(*) FILTER (kept) AS bets_after,
       avg(profit) FILTER (kept) AS profit_after, avg(profit) FILTER (kept) - avg(profit) AS gain
FROM inside GROUP BY market
"""


def prediction_profit(predictions: DataFrame, matches_df: DataFrame, tax: float = TAX,
                      margins: list[float] = MARGIN_THRESHOLDS) -> DataFrame:
    """Bets, wins and profit of a unit stake on each predicted winner, per model, season and least predicted margin.

    `tax` is taken from every stake. A true draw loses; matches without a price for the predicted winner have no bet."""
    prices = matches_df.select("match_id", "season", "bet_1", "bet_2")
    home = F.col("pred_1") > F.col("pred_2")
    goals = F.col("goals_1") - F.col("goals_2")
    bets = predictions.withColumn("match_id", F.trim("match_id")).join(prices, "match_id").select(
        "model", "season", F.round(F.abs(F.col("pred_1") - F.col("pred_2")), 4).alias("margin"),
        F.when(home, F.col("bet_1")).otherwise(F.col("bet_2")).alias("odds"),
        F.coalesce(F.when(home, goals > 0).otherwise(goals < 0), F.lit(False)).alias("won")).where("odds > 0")
    reached = bets.withColumn("threshold", F.explode(F.array(*map(F.lit, margins)))).where("margin >= threshold")
    earned = F.when(F.col("won"), F.col("odds") * (1 - tax) - 1).otherwise(-1.0)
    return reached.groupBy("model", "season", "threshold").agg(
        F.count(F.lit(1)).alias("bets"), F.count_if("won").alias("wins"), F.round(F.sum(earned), 4).alias("profit")
    ).withColumn("mean_profit", F.col("profit") / F.col("bets"))


def prediction_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_profit(tables.model_predictions(spark, tables_dir), matches(spark, tables_dir))


# Reference SQL (DuckDB)
PREDICTION_PROFIT_SQL = f"""
WITH bets AS (
  SELECT p.model, m.season, round(abs(p.pred_1 - p.pred_2), 4) AS margin,
         CASE WHEN p.pred_1 > p.pred_2 THEN m.bet_1 ELSE m.bet_2 END AS odds,
         coalesce(CASE WHEN p.pred_1 > p.pred_2 THEN p.goals_1 > p.goals_2 ELSE p.goals_1 < p.goals_2 END, false) AS won
  FROM model_predictions p JOIN ({MATCHES_SQL}) m ON trim(p.match_id) = m.match_id),
t AS (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6]::DOUBLE[]) AS threshold),
sums AS (SELECT model, season, threshold, count(*) AS bets, count(*) FILTER (won) AS wins,
                round(sum(CASE WHEN won THEN odds * 0.88 - 1 ELSE -1 END), 4) AS profit
         FROM bets JOIN t ON margin >= threshold WHERE odds > 0 GROUP BY model, season, threshold)
SELECT *, profit / bets AS mean_profit FROM sums
"""
