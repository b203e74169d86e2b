"""Cleaning of the match table: results, league aliases, price sentinels,
possession and lineups.

All of these are row-local projections over the one-row-per-match table, so
they add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions import lineups as L
from pitchlake.functions.core import outcome, outcome_label, parse_percent, positive_or_null
from pitchlake.operators.matches import MATCHES_SQL, matches
from pitchlake.sources.tables import MAIN_ODDS

# League renames that keep one name per league across seasons: the classic
# sponsor rename and the rename these tables contain.
DEFAULT_ALIASES = {"Bundesliga": "Tipico Bundesliga", "Erste Liga": "Vexa Erste Liga"}


def match_outcome(matches_df: DataFrame) -> DataFrame:
    """Result from goals as 1/0/2 and as team_1/team_0/team_2."""
    w = outcome("goals_1", "goals_2")
    return matches_df.select("match_id", w.alias("winner"), outcome_label(w).alias("label"))


def match_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_outcome(matches(spark, tables_dir))


# Reference SQL (DuckDB)
MATCH_OUTCOME_SQL = f"""
WITH m AS ({MATCHES_SQL}),
w AS (SELECT match_id, CAST(CASE WHEN goals_1 > goals_2 THEN 1 WHEN goals_1 = goals_2 THEN 0
                         WHEN goals_1 < goals_2 THEN 2 END AS INTEGER) AS winner FROM m)
SELECT match_id, winner, 'team_' || winner AS label FROM w
"""


def aliased_league(league: F.Column, aliases: dict[str, str] | None = None) -> F.Column:
    """Exact-match rename of league names; others and nulls unchanged."""
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    out = None
    for old, new in aliases.items():
        out = (F.when(league == old, F.lit(new)) if out is None else out.when(league == old, F.lit(new)))
    return league if out is None else out.otherwise(league)


def alias_leagues(matches_df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    return matches_df.withColumn("league", aliased_league(F.col("league"), aliases))


def alias_leagues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alias_leagues(matches(spark, tables_dir)).select("match_id", "season", "league")


# Reference SQL (DuckDB)
ALIAS_LEAGUES_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT match_id, season, CASE WHEN league = 'Bundesliga' THEN 'Tipico Bundesliga'
                              WHEN league = 'Erste Liga' THEN 'Vexa Erste Liga' ELSE league END AS league
FROM m
"""


def null_invalid_odds(matches_df: DataFrame, columns: list[str] | None = None,
                      zero_is_missing: bool = True) -> DataFrame:
    """Prices not greater than 0 (sentinels -1 and 0) become null.

    By default every bet_* column is cleaned, so a written table never
    carries a sentinel. Without `zero_is_missing` a price of 0 stays.
    """
    columns = [c for c in matches_df.columns if c.startswith("bet_")] if columns is None else columns
    return matches_df.withColumns({
        c: positive_or_null(c) if zero_is_missing else F.when(F.col(c) >= 0, F.col(c)) for c in columns})


def null_invalid_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_invalid_odds(matches(spark, tables_dir)).select("match_id", *MAIN_ODDS)


# Reference SQL (DuckDB)
NULL_INVALID_ODDS_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT match_id, {', '.join(f'CASE WHEN {c} > 0 THEN {c} END AS {c}' for c in MAIN_ODDS)} FROM m
"""


# ---------------------------------------------------------------- possession


def possession_values(matches_df: DataFrame) -> DataFrame:
    """possession_1/2 parsed to numbers ('55%' -> 55.0, unparsable null)."""
    return matches_df.withColumns({
        "possession_1": parse_percent("possession_1"),
        "possession_2": parse_percent("possession_2"),
    })


def normalize_possession(parsed: DataFrame) -> DataFrame:
    """Make each match's possession pair sum to 100.

    Both missing or a zero total: 50/50. One missing: the other and 100
    minus it. Otherwise home is scaled to a total of 100 and rounded half to
    even, away is the rest.
    """
    h, a = F.col("possession_1"), F.col("possession_2")
    both_missing = h.isNull() & a.isNull()
    zero_total = h.isNotNull() & a.isNotNull() & ((h + a) == 0)
    scaled = F.bround(F.lit(100.0) * h / (h + a), 0)
    home = (F.when(both_missing | zero_total, F.lit(50.0)).when(a.isNull(), h)
            .when(h.isNull(), 100.0 - a).otherwise(scaled))
    away = (F.when(both_missing | zero_total, F.lit(50.0)).when(a.isNull(), 100.0 - h)
            .when(h.isNull(), a).otherwise(100.0 - scaled))
    return parsed.withColumns({"possession_1": home, "possession_2": away})


def normalize_possession_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_possession(possession_values(matches(spark, tables_dir))).select(
        "match_id", "possession_1", "possession_2")


_PARSE_POSSESSION = "TRY_CAST(NULLIF(regexp_replace({c}, '[%\\s]', '', 'g'), '') AS DOUBLE)"

# Reference SQL (DuckDB)
NORMALIZE_POSSESSION_SQL = f"""
WITH m AS ({MATCHES_SQL}),
p AS (SELECT match_id, {_PARSE_POSSESSION.format(c='possession_1')} AS h,
             {_PARSE_POSSESSION.format(c='possession_2')} AS a FROM m)
SELECT match_id,
  CASE WHEN (h IS NULL AND a IS NULL) OR h + a = 0 THEN 50.0 WHEN a IS NULL THEN h
       WHEN h IS NULL THEN 100.0 - a ELSE round_even(100.0 * h / (h + a), 0) END AS possession_1,
  CASE WHEN (h IS NULL AND a IS NULL) OR h + a = 0 THEN 50.0 WHEN a IS NULL THEN 100.0 - h
       WHEN h IS NULL THEN a ELSE 100.0 - round_even(100.0 * h / (h + a), 0) END AS possession_2
FROM p
"""


# ------------------------------------------------------------------ lineups


def with_raw_ratings(matches_df: DataFrame) -> DataFrame:
    """Add raw_1/raw_2: each side's concatenated ratings before padding."""
    return matches_df.withColumns({"raw_1": L.raw_ratings("team_1"), "raw_2": L.raw_ratings("team_2")})


def expand_lineups(matches_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two rows per match: (match_id, side, ratings) with eleven slots or null.

    `keep` carries more match columns along, so callers that need them do
    not join the result back to the match table.
    """
    sides = F.array(
        F.struct(F.lit(1).alias("side"), L.side_slots("team_1").alias("ratings")),
        F.struct(F.lit(2).alias("side"), L.side_slots("team_2").alias("ratings")),
    )
    return matches_df.select("match_id", *(keep or []), F.inline(sides))


def expand_lineups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_lineups(matches(spark, tables_dir))


def lineup_audit(matches_df: DataFrame) -> DataFrame:
    """Sides whose concatenated rating count is not eleven."""
    raw = with_raw_ratings(matches_df)
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.size("raw_1").alias("n"), F.col("raw_1").isNotNull().alias("ok")),
        F.struct(F.lit(2).alias("side"), F.size("raw_2").alias("n"), F.col("raw_2").isNotNull().alias("ok")),
    )
    return raw.select("match_id", F.inline(sides)).filter(F.col("ok") & (F.col("n") != 11)).select(
        "match_id", "side", F.col("n").cast("int"))


def lineup_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineup_audit(matches(spark, tables_dir))


# Per-side statistics kept as model features, with the names the feature
# tables use ('<stat>_team_N').
MODEL_STATS = [
    "goals", "possession", "goal_chances", "shots_on_target", "shots_off_target", "offsides",
    "goalkeeper_saves", "fouls", "red_cards", "attacks", "dangerous_attacks",
]
SPARSE_STATS = ["expected_goals", "blocked_shots", "free_kicks", "throw_ins"]


def select_model_columns(clean: DataFrame) -> DataFrame:
    """Drop sparse statistics, line markets, raw lines and labels; rename the
    per-side statistics and formations to the `_team_N` form."""
    drop = [c for c in clean.columns
            if c.startswith(("bet_above_", "bet_below_", "bet_handicap"))
            or any(c in (f"{s}_1", f"{s}_2") for s in SPARSE_STATS)
            or "_line_" in c or c in ("label",)]
    kept = clean.drop(*drop)
    renames = {}
    for s in MODEL_STATS:
        for n in (1, 2):
            if f"{s}_{n}" in kept.columns:
                renames[f"{s}_{n}"] = f"{s}_team_{n}"
    for n in (1, 2):
        if f"team_{n}_formation" in kept.columns:
            renames[f"team_{n}_formation"] = f"formation_team_{n}"
    return kept.withColumnsRenamed(renames)


def filter_matches(df: DataFrame, odds_column: str | None = None, odds_min: float | None = None,
                   odds_max: float | None = None, league: str | None = None,
                   excluded_leagues: DataFrame | None = None, match_ids: DataFrame | list[str] | None = None) -> DataFrame:
    """The filters the analyses apply before betting or modelling.

    Inclusive odds bounds on one price column, one league, an exclusion list
    given as data (a DataFrame with a `league` column, applied as an anti
    join that keeps matches whose league is null), and a choice of ids, as a
    list or, if long, a DataFrame with a `match_id` column. All are plain
    predicates or joins, so Spark pushes them into the scan or a broadcast
    join as it sees fit.
    """
    if odds_column is not None and odds_min is not None:
        df = df.filter(F.col(odds_column) >= odds_min)
    if odds_column is not None and odds_max is not None:
        df = df.filter(F.col(odds_column) <= odds_max)
    if league is not None:
        df = df.filter(F.col("league") == league)
    if excluded_leagues is not None:
        df = df.join(excluded_leagues.select("league").distinct(), "league", "left_anti")
    if isinstance(match_ids, list):
        df = df.filter(F.col("match_id").isin(match_ids))
    elif match_ids is not None:
        df = df.join(match_ids.select("match_id"), "match_id", "left_semi")
    return df
