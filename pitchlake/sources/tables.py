"""Explicit schemas and readers for the stored football tables.

Every table is read with a declared schema, never inferred, so a drifting
file fails loudly instead of silently reshaping the plan. Readers return lazy
DataFrames; Catalyst prunes the columns a job does not use and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Per-side match statistics stored as <name>_1 / <name>_2, in stored order.
STAT_NAMES = [
    "expected_goals",
    "possession",
    "goal_chances",
    "shots_on_target",
    "shots_off_target",
    "blocked_shots",
    "free_kicks",
    "offsides",
    "throw_ins",
    "goalkeeper_saves",
    "fouls",
    "red_cards",
    "attacks",
    "dangerous_attacks",
]

# Goal lines of the over/under market as written in column names ('_5' is .5).
TOTAL_LINES = ["0_5", "1_5", "2", "2_5", "3", "3_5", "4_5"]

# Handicap lines as written in column names (m minus, p plus, 0 the zero line).
HANDICAP_LINES = ["m2_5", "m1_5", "m1", "m0_5", "0", "p0_5", "p1", "p1_5", "p2_5"]

# The six main prices: 1X2 and double chance.
MAIN_ODDS = ["bet_1", "bet_x", "bet_2", "bet_1x", "bet_12", "bet_x2"]


def _match_rows_fields() -> list[T.StructField]:
    s, i, d = T.StringType(), T.IntegerType(), T.DoubleType()
    fields = [
        T.StructField("match_id", s),
        T.StructField("season", s),
        T.StructField("date", s),
        T.StructField("league", s),
        T.StructField("turn", i),
        T.StructField("team_1", s),
        T.StructField("team_2", s),
        T.StructField("goals_1", i),
        T.StructField("goals_2", i),
        T.StructField("winner", i),
    ]
    for name in STAT_NAMES:
        kind = s if name == "possession" else d
        fields += [T.StructField(f"{name}_1", kind), T.StructField(f"{name}_2", kind)]
    fields += [T.StructField("team_1_formation", s), T.StructField("team_2_formation", s)]
    for side in (1, 2):
        fields += [T.StructField(f"team_{side}_line_{k}", s) for k in range(6)]
    fields += [T.StructField(c, d) for c in MAIN_ODDS]
    for line in TOTAL_LINES:
        fields += [T.StructField(f"bet_above_{line}", d), T.StructField(f"bet_below_{line}", d)]
    for line in HANDICAP_LINES:
        fields += [
            T.StructField(f"bet_handicap_{line}_1", d),
            T.StructField(f"bet_handicap_{line}_2", d),
        ]
    return fields


MATCH_ROWS_SCHEMA = T.StructType(_match_rows_fields())

# Stored columns that whole-table results gather into lists, each in table order.
LISTED_COLUMNS = {
    "stats": [f"{name}_{n}" for name in STAT_NAMES if name != "possession" for n in (1, 2)],
    "lines": [f"team_{n}_line_{k}" for n in (1, 2) for k in range(6)],
    "prices": [c for c in MATCH_ROWS_SCHEMA.names if c.startswith("bet_")],
}


def gathered(rows: DataFrame) -> DataFrame:
    """Stored match rows with their statistics, lines and prices as one list each, nulls kept; columns beyond the stored
    ones follow."""
    single = [c for c in MATCH_ROWS_SCHEMA.names if not any(c in cs for cs in LISTED_COLUMNS.values())]
    lists = {name: F.array(*columns).alias(name) for name, columns in LISTED_COLUMNS.items()}
    at = single.index("team_1_formation")
    return rows.select(*single[:at], lists["stats"], *single[at:], lists["lines"], lists["prices"],
                       *[c for c in rows.columns if c not in MATCH_ROWS_SCHEMA.names])


MATCH_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("tab", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

LISTING_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

LEAGUE_LINKS_SCHEMA = T.StructType(
    [
        T.StructField("discipline", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
)

SCRAPE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REVIEW_DECISIONS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("remove", T.BooleanType()),
        T.StructField("decided_at", T.TimestampNTZType()),
    ]
)

MODEL_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("goals_1", T.IntegerType()),
        T.StructField("goals_2", T.IntegerType()),
        T.StructField("pred_1", T.DoubleType()),
        T.StructField("pred_2", T.DoubleType()),
    ]
)

SCHEMAS = {
    "match_rows": MATCH_ROWS_SCHEMA,
    "match_pages": MATCH_PAGES_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "league_links": LEAGUE_LINKS_SCHEMA,
    "scrape_log": SCRAPE_LOG_SCHEMA,
    "review_decisions": REVIEW_DECISIONS_SCHEMA,
    "model_predictions": MODEL_PREDICTIONS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from `<tables_dir>/<name>.parquet` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_rows")


def match_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_pages")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def league_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "league_links")


def scrape_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scrape_log")


def review_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_decisions")


def model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")
