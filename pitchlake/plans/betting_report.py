"""The betting report: every betting analysis in one run over one settled-bet table.

Bets are settled once and checkpointed; odds bins for every market, the
best bands, league profits inside them, the worst-league votes and the line
market profits are all computed from it. The leagues voted worst are then
removed from the in-band bets by an anti join (the exclusion list is data,
never typed in), and the summary shows each market before and after.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import betting
from pitchlake.operators.cleaning import alias_leagues
from pitchlake.operators.matches import matches
from pitchlake.session import checkpointed


def betting_report(matches_df: DataFrame, fraction: float = 0.2, min_votes: int = 2,
                   aliases: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All report sections as DataFrames keyed by section name."""
    cleaned = alias_leagues(matches_df, aliases)
    bets = checkpointed(betting.settle_result_bets(cleaned))
    bins = None
    for market, _, _ in betting.RESULT_MARKETS:
        part = betting.odds_bin_profit(bets, market=market).withColumn("market", F.lit(market))
        bins = part if bins is None else bins.unionByName(part)
    bands = betting.best_odds_band(bets, fraction)
    league_profit = betting.league_band_profit(bets, bands)
    worst = betting.worst_leagues(league_profit)
    votes = betting.worst_league_votes(worst)
    lines = betting.line_profit(cleaned)
    in_band = bets.join(F.broadcast(bands.select("market", "start_odds", "end_odds")), "market").filter(
        F.col("odds").between(F.col("start_odds"), F.col("end_odds")))
    kept = betting.exclude_leagues(in_band, votes, min_votes)
    overall = bets.groupBy("market").agg(
        F.count(F.lit(1)).alias("bets"), F.avg(F.col("won").cast("double")).alias("win_rate"),
        F.avg("profit").alias("mean_profit"))
    after = kept.groupBy("market").agg(F.count(F.lit(1)).alias("band_bets_kept"),
                                       F.avg("profit").alias("band_mean_profit_kept"))
    summary = overall.join(bands.select("market", "start_odds", "end_odds",
                                        F.col("mean_profit").alias("band_mean_profit")), "market", "left").join(
        after, "market", "left").orderBy("market")
    return {"bets": bets, "odds_bins": bins, "best_bands": bands, "league_band_profit": league_profit,
            "worst_leagues": worst, "worst_league_votes": votes, "line_profit": lines, "summary": summary}


def write_betting_report(report: dict[str, DataFrame], out_dir: str) -> None:
    for name, df in report.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))


def report_rows(report: dict[str, DataFrame]) -> DataFrame:
    """All sections in one table: `section` names a row's section, and columns
    that a section lacks are null."""
    sections = [df.select(F.lit(name).alias("section"), "*") for name, df in report.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections)


def betting_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_rows(betting_report(matches(spark, tables_dir)))
