"""Where every match of a load stands, so that the next run of the scraper fetches only what is needed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.core import trimmed
from pitchlake.operators.quality import completeness_checks
from pitchlake.operators.scrape import confirmed_removals, listed_ids, parse_error_log
from pitchlake.plans.assemble import assemble_matches
from pitchlake.sources import tables


def load_status(listings: DataFrame, match_rows: DataFrame, pages: DataFrame, log: DataFrame,
                decisions: DataFrame) -> DataFrame:
    """One row per listed or stored match id: season, status, failed_checks and failures.

    The season is the first in text order under which the id is listed or stored. The status is the first that holds:
    removed (a review confirmed it), incomplete (stored, but fails a completeness check), complete (stored), fetched (its
    pages are there and readable), failed (the log holds failures) or pending.

    Every table says what it knows about an id in rows of one form; a single aggregation by id puts them together."""
    # What a match's pages say of its date is on the statistics tab alone.
    readable = assemble_matches(pages.filter("tab = 'stats'"), listings)[0].filter("date IS NOT NULL")
    known = [
        listed_ids(listings).select("match_id", "season"),
        match_rows.select("match_id", "season", F.lit(True).alias("stored")),
        completeness_checks(match_rows).select("match_id", "check"),
        confirmed_removals(decisions).select("match_id", F.lit(True).alias("removed")),
        readable.select("match_id", F.lit(True).alias("fetched")),
        parse_error_log(log).select("match_id", F.lit(1).alias("failure")),
    ]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), known)

    def holds(fact: str) -> Column:
        return F.coalesce(F.bool_or(fact), F.lit(False)).alias(fact)

    matches = facts.withColumn("match_id", trimmed("match_id")).groupBy("match_id").agg(
        F.min("season").alias("season"), holds("stored"), holds("removed"), holds("fetched"),
        F.size(F.collect_set("check")).cast("long").alias("failed_checks"), F.count("failure").alias("failures"))
    status = (F.when(F.col("removed"), "removed").when(F.col("stored") & (F.col("failed_checks") > 0), "incomplete")
              .when(F.col("stored"), "complete").when(F.col("fetched"), "fetched")
              .when(F.col("failures") > 0, "failed").otherwise("pending"))
    # Ids that only pages, log or reviews name have no season.
    return matches.filter(F.col("season").isNotNull()).select(
        "match_id", "season", status.alias("status"), "failed_checks", "failures")


def load_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_status(tables.listing_pages(spark, tables_dir), tables.match_rows(spark, tables_dir),
                       tables.match_pages(spark, tables_dir), tables.scrape_log(spark, tables_dir),
                       tables.review_decisions(spark, tables_dir))
