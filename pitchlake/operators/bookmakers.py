"""Compare the bookmakers whose prices stand on the fetched 1X2 pages.

Each page is read inside its own row: the rows of its odds table become an array
of (bookmaker, prices), from which the page's best prices follow without a
shuffle. Only one small row per match and bookmaker is aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions import html as H
from pitchlake.operators.extract import last_per_key, latest_fetches
from pitchlake.sources import tables


def priced_rows(pages: DataFrame) -> DataFrame:
    """(match_id, offers): the current 1X2 page of every match with its offers (bookmaker, home, draw, away).

    An offer needs a titled bookmaker link and three prices above 0; a bookmaker's last offer counts."""

    def offer(row):
        prices = F.transform(F.regexp_extract_all(row, F.lit(H.ANY_ODD_LINK), 1),
                             lambda p: F.trim(p).try_cast("double"))
        return F.struct(H.strip_tags(H.first_text(row, H.BOOKMAKER)).alias("bookmaker"), F.get(prices, 0).alias("home"),
                        F.get(prices, 1).alias("draw"), F.get(prices, 2).alias("away"))

    offers = F.filter(F.transform(H.split_after(F.col("html"), H.ODDS_ROW), offer), lambda o: (
        o["bookmaker"].isNotNull() & (o["home"] > 0) & (o["draw"] > 0) & (o["away"] > 0)
        & ~F.isnan(o["home"]) & ~F.isnan(o["draw"]) & ~F.isnan(o["away"])))
    read = pages.where(F.col("tab") == "1x2").select("fetch_id", "match_id", offers.alias("offers"))
    return read.join(latest_fetches(pages, "1x2").select("fetch_id"), "fetch_id", "left_semi").select(
        "match_id", last_per_key(F.col("offers"), "bookmaker").alias("offers"))


def bookmaker_comparison(pages: DataFrame) -> DataFrame:
    """Per bookmaker: matches priced, mean margin, and how often it has the page's best price for each result.

    A bookmaker that shares the best price has it too."""
    sides = ("home", "draw", "away")
    best = [F.array_max(F.col("offers")[s]).alias(f"top_{s}") for s in sides]
    offers = priced_rows(pages).select(*best, F.inline("offers"))
    return offers.groupBy("bookmaker").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(F.expr("1 / home + 1 / draw + 1 / away - 1")).alias("mean_margin"),
        *[F.count_if(F.col(s) == F.col(f"top_{s}")).alias(f"best_{s}") for s in sides])


def bookmaker_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookmaker_comparison(tables.match_pages(spark, tables_dir))
