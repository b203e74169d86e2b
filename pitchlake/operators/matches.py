"""The stored match table, reduced to one row per match.

The scraper stores some matches twice (identical repeats and re-scrapes with
different gaps) and pads a few ids with spaces. Every analysis works on one
row per trimmed id: the row with the most filled fields, and among equally
filled rows the one that sorts last comparing its columns in table order with
nulls first. That is one shuffle on `match_id`, done with a single `max` over
a struct whose first field is the filled count, so the choice is exact and
deterministic however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.core import count_non_null_sql, parse_kickoff, quoted, trimmed
from pitchlake.sources import tables


def one_row_per_match(rows: DataFrame) -> DataFrame:
    """Trim ids and keep the best row per id (see module docstring)."""
    columns = rows.columns
    rows = rows.withColumn("match_id", trimmed("match_id"))
    fields = ", ".join(quoted(c) for c in columns)
    ranked = F.expr(f"max(struct({count_non_null_sql(columns)} AS _filled, {fields}))")
    best = rows.groupBy("match_id").agg(ranked.alias("_best"))
    return best.selectExpr(*[f"_best.{quoted(c)} AS {quoted(c)}" for c in columns])


def matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trimmed match id of the stored season table."""
    return one_row_per_match(tables.match_rows(spark, tables_dir))


# Columns of the validated match table.
LOADED_COLUMNS = [
    "match_id", "season", "kickoff", "league", "turn",
    "team_1", "team_2", "goals_1", "goals_2", "winner",
]


def with_rejection_reason(rows: DataFrame) -> DataFrame:
    """Add `kickoff` and `reject_reason` (null for usable rows)."""
    team_1_blank = F.col("team_1").isNull() | (F.trim("team_1") == "")
    team_2_blank = F.col("team_2").isNull() | (F.trim("team_2") == "")
    kickoff = parse_kickoff("date")
    return rows.withColumn("kickoff", kickoff).withColumn(
        "reject_reason",
        F.when(F.col("kickoff").isNull(), F.lit("unparsable kick-off"))
        .when(team_1_blank, F.lit("missing home team"))
        .when(team_2_blank, F.lit("missing away team")),
    )


def accepted_matches(rows: DataFrame) -> DataFrame:
    """Usable rows only, one per trimmed id, all stored columns plus `kickoff`.

    Rejected rows are removed before choosing, so a usable re-scrape of an id
    wins over a broken one.
    """
    checked = with_rejection_reason(rows.withColumn("match_id", trimmed("match_id")))
    accepted = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason", "kickoff")
    return one_row_per_match(accepted).withColumn("kickoff", parse_kickoff("date"))


def load_matches(rows: DataFrame) -> DataFrame:
    """The validated, typed match table (one row per kept match)."""
    return accepted_matches(rows).select(*LOADED_COLUMNS)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Quarantine: every unusable stored row with the reason it was rejected."""
    checked = with_rejection_reason(rows.withColumn("match_id", trimmed("match_id")))
    return checked.filter(F.col("reject_reason").isNotNull())


def write_loaded_matches(rows: DataFrame, out_dir: str) -> None:
    """Write the clean typed table partitioned by season and the quarantine.

    Dynamic partition overwrite replaces exactly the seasons being written, so
    a re-run of one season leaves the others alone.
    """
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        accepted_matches(rows).write.mode("overwrite").partitionBy("season").parquet(
            f"{out_dir}/matches"
        )
        rejected_rows(rows).write.mode("overwrite").partitionBy("season").parquet(
            f"{out_dir}/rejected"
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def load_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_matches(tables.match_rows(spark, tables_dir))


def _matches_sql(source: str = "match_rows") -> str:
    columns = [f.name for f in tables.MATCH_ROWS_SCHEMA.fields]
    filled = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in columns)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return (
        "SELECT * EXCLUDE (_filled, _rn) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY _filled DESC, {order}) AS _rn "
        f"FROM (SELECT * REPLACE (trim(match_id) AS match_id), {filled} AS _filled FROM {source})"
        ") WHERE _rn = 1"
    )


# Reference SQL (DuckDB) for the one-row-per-match base that other checks build on.
MATCHES_SQL = _matches_sql()

# Reference SQL (DuckDB): common tables up to `best`, the stored row kept for each usable match.
KEPT_ROWS_SQL = f"""
WITH parsed AS (
  SELECT * REPLACE (trim(match_id) AS match_id),
         coalesce(
           CASE WHEN regexp_full_match(date, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}')
                THEN try_strptime(date, '%d.%m.%Y %H:%M') END,
           CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END) AS _kickoff
  FROM match_rows),
accepted AS (
  SELECT * EXCLUDE (_kickoff) FROM parsed
  WHERE _kickoff IS NOT NULL AND trim(coalesce(team_1, '')) <> '' AND trim(coalesce(team_2, '')) <> ''),
best AS ({_matches_sql("accepted")})"""

# Reference SQL (DuckDB) for the validated match table.
LOAD_MATCHES_SQL = f"""{KEPT_ROWS_SQL}
SELECT match_id, season,
       coalesce(try_strptime(date, '%d.%m.%Y %H:%M'), try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS kickoff,
       league, turn, team_1, team_2, goals_1, goals_2, winner
FROM best
"""
