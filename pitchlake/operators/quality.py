"""Completeness checks that drive re-fetching, and the rating gap report.

The eight checks run on the stored rows as scraped (repeats included, ids
trimmed) and produce one re-fetch list per check and season. Each row is
tested once for all checks (an array of failed check names, exploded), so
the table is read once and only failing ids are shuffled for the distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.core import trimmed
from pitchlake.functions.lineups import SLOTS
from pitchlake.operators import cleaning
from pitchlake.operators.matches import matches
from pitchlake.sources import tables


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _present_count(cols: list[str]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def completeness_failures(rows: DataFrame) -> list[tuple[str, Column]]:
    """(check name, failing condition) for the eight re-fetch checks.

    Sentinel prices 0 and -1 count as present: they say the market was seen.
    """
    cols = rows.columns
    above = [c for c in cols if c.startswith("bet_above_")]
    below = [c for c in cols if c.startswith("bet_below_")]
    handicap = [c for c in cols if c.startswith("bet_handicap")]
    return [
        ("goals", F.col("goals_1").isNull() | F.col("goals_2").isNull()),
        ("possession", _blank("possession_1") | _blank("possession_2")),
        ("formations", _blank("team_1_formation") | _blank("team_2_formation")),
        ("ratings", _blank("team_1_line_1") | _blank("team_2_line_1")),
        ("odds_1x2", _present_count(["bet_1", "bet_x", "bet_2"]) < 3),
        ("odds_double_chance", _present_count(["bet_1x", "bet_12", "bet_x2"]) < 3),
        ("odds_totals", (_present_count(above) < 2) | (_present_count(below) < 2)),
        ("odds_handicap", _present_count(handicap) < 2),
    ]


def completeness_checks(rows: DataFrame) -> DataFrame:
    """Distinct (season, check, match_id) failing in at least one stored row."""
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in completeness_failures(rows)]),
        lambda x: x.isNotNull())
    return rows.select("season", F.explode(failed).alias("check"), trimmed("match_id").alias("match_id")).distinct()


def completeness_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness_checks(tables.match_rows(spark, tables_dir))


def _completeness_sql() -> str:
    names = [f.name for f in tables.MATCH_ROWS_SCHEMA.fields]

    def cnt(cs):
        return " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cs)

    def blank(c):
        return f"({c} IS NULL OR trim({c}) = '')"

    above = [c for c in names if c.startswith("bet_above_")]
    below = [c for c in names if c.startswith("bet_below_")]
    hcap = [c for c in names if c.startswith("bet_handicap")]
    checks = [
        ("goals", "goals_1 IS NULL OR goals_2 IS NULL"),
        ("possession", f"{blank('possession_1')} OR {blank('possession_2')}"),
        ("formations", f"{blank('team_1_formation')} OR {blank('team_2_formation')}"),
        ("ratings", f"{blank('team_1_line_1')} OR {blank('team_2_line_1')}"),
        ("odds_1x2", f"{cnt(['bet_1', 'bet_x', 'bet_2'])} < 3"),
        ("odds_double_chance", f"{cnt(['bet_1x', 'bet_12', 'bet_x2'])} < 3"),
        ("odds_totals", f"({cnt(above)}) < 2 OR ({cnt(below)}) < 2"),
        ("odds_handicap", f"({cnt(hcap)}) < 2"),
    ]
    parts = [f"SELECT season, '{n}' AS check, trim(match_id) AS match_id FROM match_rows WHERE {c}"
             for n, c in checks]
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL ".join(parts) + ")"


# Reference SQL (DuckDB)
COMPLETENESS_CHECKS_SQL = _completeness_sql()


def write_refetch_lists(failures: DataFrame, out_dir: str) -> None:
    """One headerless id list per check and season (one id per line).

    Dynamic partition overwrite replaces the lists of the checks and seasons
    written now and leaves older ones of other partitions alone.
    """
    spark = failures.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        failures.select("check", "season", "match_id").write.mode(
            "overwrite").partitionBy("check", "season").text(out_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def missing_ratings_by_league(matches_df: DataFrame) -> DataFrame:
    """Per side and slot: matches with the slot missing and the leagues involved.

    Only the distinct (side, slot, league) triples meet in the final
    aggregation, so the league lists stay as short as the league count.
    """
    expanded = cleaning.expand_lineups(matches_df, keep=["league"])
    empty = F.array_repeat(F.lit(None).cast("double"), SLOTS)
    slots = expanded.select(
        "side", "league",
        F.posexplode(F.coalesce(F.col("ratings"), empty)).alias("slot", "value"),
    ).filter(F.col("value").isNull())
    counts = slots.groupBy("side", "slot", "league").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("side", "slot").agg(
        F.sum("n").alias("missing"),
        F.array_sort(F.collect_list("league")).alias("leagues"),
    ).select(F.col("side").cast("int"), F.col("slot").cast("int"), F.col("missing").cast("long"), "leagues")


def missing_ratings_by_league_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_ratings_by_league(matches(spark, tables_dir))
