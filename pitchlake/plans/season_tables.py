"""The derived season tables: cleaned matches, team form, and the pre-match
model table.

Stages run in a fixed order: league aliases and
price sentinels first; possession (team mean, then the pair normalisation);
statistics (team median, red cards 0); formations (team mode); rating slots
(team and result mean, scoreline mode with noise, season median); odds
(double chance, single prices, team means). The form features are computed
on the cleaned rows, and the model table shifts them to pre-match values
through each team's previous match.

Long chains are cut at the cleaned table with a reliable checkpoint in the
cluster's shared checkpoint folder, so a lost executor recomputes from there
and the planner works on a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.lineups import SLOTS
from pitchlake.operators import cleaning, features, impute
from pitchlake.operators.cleaning import MODEL_STATS
from pitchlake.operators.matches import accepted_matches
from pitchlake.session import checkpoint_dir, checkpointed
from pitchlake.sources import tables

PLAYER_COLUMNS = [f"player_{k}" for k in range(SLOTS)]



def _slots_wide(rows: DataFrame) -> DataFrame:
    """Side rows with s0..s10 back to one row per match, player_k_team_N."""
    parts = []
    for side in (1, 2):
        part = rows.filter(F.col("side") == side).select(
            "match_id", *[F.col(f"s{k}").alias(f"player_{k}_team_{side}") for k in range(SLOTS)])
        parts.append(part)
    return parts[0].join(parts[1], "match_id", "full")


def _team_side_fills(df: DataFrame) -> DataFrame:
    """Possession mean, statistic medians and formation mode per team and
    side in one aggregation per side, so the plan references its input only
    twice however many columns are filled."""
    df = df.withColumns({
        "team_1_formation": F.when(F.trim("team_1_formation") != "", F.col("team_1_formation")),
        "team_2_formation": F.when(F.trim("team_2_formation") != "", F.col("team_2_formation")),
    })
    out = df
    for n in (1, 2):
        team = f"team_{n}"
        aggs = [F.avg(f"possession_{n}").alias(f"_g_possession_{n}"),
                F.mode(f"team_{n}_formation", True).alias(f"_g_team_{n}_formation")]
        aggs += [F.median(f"{s}_{n}").alias(f"_g_{s}_{n}") for s in impute.MEDIAN_STATS]
        groups = df.filter(F.col(team).isNotNull()).groupBy("season", team).agg(*aggs)
        out = out.join(groups, ["season", team], "left")
    filled = {}
    for n in (1, 2):
        p = f"possession_{n}"
        filled[p] = F.when(F.col(f"team_{n}").isNull() & F.col(p).isNull(), F.lit(50.0)).otherwise(
            F.coalesce(F.col(p), F.col("_g_" + p)))
        f = f"team_{n}_formation"
        filled[f] = F.coalesce(F.col(f), F.col("_g_" + f))
        for s in impute.MEDIAN_STATS:
            c = f"{s}_{n}"
            filled[c] = F.coalesce(F.col(c), F.col("_g_" + c), F.lit(0.0))
        filled[f"red_cards_{n}"] = F.coalesce(F.col(f"red_cards_{n}"), F.lit(0.0))
    out = out.withColumns(filled)
    return out.drop(*[c for c in out.columns if c.startswith("_g_")])


def clean_match_table(loaded: DataFrame, aliases: dict[str, str] | None = None, seed: int = 42) -> DataFrame:
    """The full cleaning and imputation chain over the validated matches.

    `loaded` holds all stored columns plus `kickoff` (see
    `accepted_matches`). The result keeps every stored column, with prices
    and possession cleaned and filled, and adds the eleven rating slots per
    side as `player_<k>_team_<N>`. The team-level fills run first and are
    checkpointed; the rating and price fills build on that checkpoint.
    """
    df = cleaning.null_invalid_odds(cleaning.alias_leagues(loaded, aliases))
    df = _team_side_fills(cleaning.possession_values(df))
    base = checkpointed(cleaning.normalize_possession(df))
    # Every fill reads its input twice; the lineups are parsed once.
    rows = checkpointed(impute.side_ratings(base))
    rows = impute.fill_ratings_by_result(rows)
    rows = impute.fill_ratings_by_scoreline(rows, seed)
    rows = checkpointed(impute.fill_ratings_by_season_median(rows))
    odds = impute.impute_odds_team_mean(impute.derive_single_odds(impute.derive_double_chance_odds(base)))
    return odds.join(_slots_wide(rows), "match_id", "left")


def clean_match_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_match_table(accepted_matches(tables.match_rows(spark, tables_dir)))


def write_season_table(df: DataFrame, out_dir: str) -> None:
    """Parquet partitioned by season; a re-run replaces the seasons written."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy("season").parquet(out_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def select_model_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.select_model_columns(clean_match_table_job(spark, tables_dir))


# ------------------------------------------------------------- team form

# Statistics carried per side into the form table (`<stat>_team_N`).
SIDE_STATS = MODEL_STATS
FORM_VALUES = (
    SIDE_STATS + ["formation"] + PLAYER_COLUMNS + [f"player_{k}_last_5_avg" for k in range(SLOTS)]
    + ["total_goals_scored", "total_goals_conceded", "total_wins", "total_draws", "total_losses",
       "total_points", "avg_goals_last_5", "wins_last_5", "draws_last_5", "losses_last_5", "ranking"]
)


def _side_view(clean: DataFrame) -> DataFrame:
    """Two rows per match with the side's own values under plain names."""
    sides = []
    for side, own, other in ((1, "1", "2"), (2, "2", "1")):
        fields = [F.lit(side).alias("side"), F.col(f"team_{own}").alias("team"),
                  F.col(f"team_{other}").alias("opponent"),
                  F.col(f"goals_{own}").alias("goals_for"), F.col(f"goals_{other}").alias("goals_against")]
        fields += [F.col(f"{s}_{own}").alias(s) for s in SIDE_STATS if s != "goals"]
        fields.append(F.col(f"team_{own}_formation").alias("formation"))
        fields += [F.col(f"player_{k}_team_{own}").alias(f"player_{k}") for k in range(SLOTS)]
        sides.append(F.struct(*fields))
    view = clean.select("match_id", "season", "league", "kickoff", "turn", F.inline(F.array(*sides)))
    res = (F.when(F.col("goals_for") > F.col("goals_against"), "W")
           .when(F.col("goals_for") == F.col("goals_against"), "D")
           .when(F.col("goals_for") < F.col("goals_against"), "L"))
    return view.withColumn("result", res).withColumn("goals", F.col("goals_for"))


def form_rows(clean: DataFrame) -> DataFrame:
    """One row per match and side with the 45 form values (plus keys)."""
    view = _side_view(clean)
    league = features.history(*features.LEAGUE_HISTORY)
    running = league.rowsBetween(Window.unboundedPreceding, 0)
    last5 = league.rowsBetween(-4, 0)
    form5 = features.history("season", "team").rowsBetween(-4, 0)
    out = view.select(
        "*",
        *[F.avg(f"player_{k}").over(last5).alias(f"player_{k}_last_5_avg") for k in range(SLOTS)],
        F.coalesce(F.sum("goals_for").over(running), F.lit(0)).cast("long").alias("total_goals_scored"),
        F.coalesce(F.sum("goals_against").over(running), F.lit(0)).cast("long").alias("total_goals_conceded"),
        F.count_if(F.col("result") == "W").over(running).alias("total_wins"),
        F.count_if(F.col("result") == "D").over(running).alias("total_draws"),
        F.count_if(F.col("result") == "L").over(running).alias("total_losses"),
        F.avg("goals_for").over(form5).alias("avg_goals_last_5"),
        F.count_if(F.col("result") == "W").over(form5).alias("wins_last_5"),
        F.count_if(F.col("result") == "D").over(form5).alias("draws_last_5"),
        F.count_if(F.col("result") == "L").over(form5).alias("losses_last_5"),
    ).withColumn("total_points", 3 * F.col("total_wins") + F.col("total_draws"))
    ranks = features.league_standings(clean)
    rank_long = ranks.select("match_id", F.inline(F.array(
        F.struct(F.lit(1).alias("side"), F.col("rank_1").alias("ranking")),
        F.struct(F.lit(2).alias("side"), F.col("rank_2").alias("ranking")))))
    return out.join(rank_long, ["match_id", "side"], "left")


def team_form_table(clean: DataFrame) -> DataFrame:
    """Cleaned match rows plus the 45 form values per side as `<value>_team_N`.

    The form rows feed both sides' columns, so they are checkpointed once
    rather than computed twice.
    """
    rows = checkpointed(form_rows(clean))
    wide = []
    for side in (1, 2):
        wide.append(rows.filter(F.col("side") == side).select(
            "match_id", *[F.col(v).alias(f"{v}_team_{side}") for v in FORM_VALUES]))
    keep = [c for c in clean.columns
            if c in ("match_id", "season", "kickoff", "date", "league", "turn", "team_1", "team_2", "winner")
            or c in impute.MAIN_ODDS]
    return clean.select(*keep).join(wide[0], "match_id", "left").join(wide[1], "match_id", "left")


def team_form_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = checkpointed(clean_match_table_job(spark, tables_dir))
    return team_form_table(clean)


# ----------------------------------------------------------- model table


def model_table(clean: DataFrame) -> DataFrame:
    """Pre-match rows: current league, teams, prices and goals, plus the 45
    form values of both teams in their previous match (prefixes 1_ home,
    2_ away) and of those previous matches' opponents (3_, 4_).

    The previous match is a strict as-of lookup over all seasons and
    leagues; a team without history gets nulls and the row stays. Each row
    carries the form values of both sides through that lookup, so nothing is
    joined back to the form rows.
    """
    values = F.struct(*FORM_VALUES)
    sides = form_rows(clean).groupBy("match_id", "kickoff").agg(*[
        F.first(F.when(F.col("side") == side, F.struct("team", values.alias("form"))), ignorenulls=True).alias(f"_{side}")
        for side in (1, 2)])
    seen = sides.select("match_id", "kickoff", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"_{side}.team").alias("team"), F.col(f"_{side}.form").alias("own"),
                 F.col(f"_{3 - side}.form").alias("opponent")) for side in (1, 2)])))
    before = features.with_previous(seen, F.struct("own", "opponent")).groupBy("match_id").agg(*[
        F.first(F.when(F.col("side") == side, F.col("_p")), ignorenulls=True).alias(f"_{side}") for side in (1, 2)])
    base = clean.select("match_id", "season", "kickoff", "league", "team_1", "team_2",
                        "bet_1", "bet_x", "bet_2", F.col("goals_1").alias("goals_team_1"),
                        F.col("goals_2").alias("goals_team_2"))
    previous = [F.col(f"_{side}.{whose}.{v}").alias(f"{prefix}_{v}")
                for side, whose, prefix in ((1, "own", 1), (1, "opponent", 3), (2, "own", 2), (2, "opponent", 4))
                for v in FORM_VALUES]
    return base.join(before, "match_id", "left").select(*base.columns, *previous)


def model_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = checkpointed(clean_match_table_job(spark, tables_dir))
    return model_table(clean)
