"""Team form features.

Each match is seen from both sides (`team_match_view`), and a team's history
is its rows in kick-off order (ties by match_id), home and away together.
Running totals, five-match averages, round blocks, league standings and the
previous match are window functions over that history.

Window partitions are a team's season in one league (or, for the previous
match, a team's whole history). Their size is bounded by the fixture list,
a few dozen to a few hundred rows, however large the table grows, so these
windows spread over as many tasks as there are teams. Rows without a usable
kick-off or team are rejected by `load_matches` before any of this, so no
null team can collect into one window partition. All frames include the
current match; `previous_match_features` shifts them to pre-match values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions import lineups as L
from pitchlake.functions.lineups import SLOTS
from pitchlake.functions.ranking import join_null_safe, positions
from pitchlake.session import checkpointed
from pitchlake.operators.matches import LOAD_MATCHES_SQL, accepted_matches
from pitchlake.sources import tables


def kickoff_micros(c: str = "kickoff") -> Column:
    """Microseconds since 1970 of a timestamp_ntz, independent of time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")


def _result(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, F.lit("W")).when(gf == ga, F.lit("D")).when(gf < ga, F.lit("L"))


def team_match_view(loaded: DataFrame, with_ratings: bool = False, carry: list[str] | None = None) -> DataFrame:
    """Two rows per match: the home side (1) and the away side (2).

    `loaded` is the validated match table (all stored columns plus kickoff).
    With `with_ratings` each row also carries that side's eleven rating
    slots from the same stored row; `carry` names more match columns to keep.
    """
    extra = []
    if with_ratings:
        loaded = loaded.withColumns({"r1": L.side_slots("team_1"), "r2": L.side_slots("team_2")})
    sides = []
    for side, own, other in ((1, "1", "2"), (2, "2", "1")):
        fields = [
            F.lit(side).alias("side"), F.col(f"team_{own}").alias("team"),
            F.col(f"team_{other}").alias("opponent"),
            F.col(f"goals_{own}").alias("goals_for"), F.col(f"goals_{other}").alias("goals_against"),
        ]
        if with_ratings:
            fields.append(F.col(f"r{own}").alias("ratings"))
        sides.append(F.struct(*fields))
    if with_ratings:
        extra = ["ratings"]
    carry = carry or []
    view = loaded.select("match_id", "season", "league", "kickoff", "turn", *carry, F.inline(F.array(*sides)))
    return view.select(
        "match_id", "side", "season", "league", "kickoff", "team", "opponent",
        "goals_for", "goals_against", _result(F.col("goals_for"), F.col("goals_against")).alias("result"),
        "turn", *carry, *extra,
    )


VIEW_COLUMNS = ["match_id", "side", "season", "league", "kickoff", "team", "opponent",
                "goals_for", "goals_against", "result"]


def team_matches(spark: SparkSession, tables_dir: str, with_ratings: bool = False) -> DataFrame:
    return team_match_view(accepted_matches(tables.match_rows(spark, tables_dir)), with_ratings)


def team_match_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_matches(spark, tables_dir).select(*VIEW_COLUMNS)


# Reference SQL (DuckDB)
TEAM_MATCH_VIEW_SQL = f"""
WITH l AS ({LOAD_MATCHES_SQL}),
t AS (SELECT match_id, 1 AS side, season, league, kickoff, team_1 AS team, team_2 AS opponent,
             goals_1 AS goals_for, goals_2 AS goals_against FROM l
      UNION ALL
      SELECT match_id, 2, season, league, kickoff, team_2, team_1, goals_2, goals_1 FROM l)
SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D'
               WHEN goals_for < goals_against THEN 'L' END AS result
FROM t
"""


def history(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("kickoff", "match_id")


LEAGUE_HISTORY = ("season", "league", "team")


def rolling_player_ratings(view: DataFrame, n: int = 5) -> DataFrame:
    """Mean of each rating slot over the team's last n matches (current included)."""
    frame = history(*LEAGUE_HISTORY).rowsBetween(-(n - 1), 0)
    avgs = [F.avg(F.col("ratings")[k]).over(frame) for k in range(SLOTS)]
    return view.select("match_id", "side", F.array(*avgs).alias("avg_ratings"))


def rolling_player_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_player_ratings(team_matches(spark, tables_dir, with_ratings=True))


def cumulative_goals(view: DataFrame) -> DataFrame:
    frame = history(*LEAGUE_HISTORY).rowsBetween(Window.unboundedPreceding, 0)
    return view.select(
        "match_id", "side",
        F.coalesce(F.sum("goals_for").over(frame), F.lit(0)).cast("long").alias("goals_scored"),
        F.coalesce(F.sum("goals_against").over(frame), F.lit(0)).cast("long").alias("goals_conceded"),
    )


def cumulative_goals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_goals(team_matches(spark, tables_dir))


# Reference SQL (DuckDB)
CUMULATIVE_GOALS_SQL = f"""
WITH v AS ({TEAM_MATCH_VIEW_SQL})
SELECT match_id, side,
  CAST(coalesce(sum(goals_for) OVER w, 0) AS BIGINT) AS goals_scored,
  CAST(coalesce(sum(goals_against) OVER w, 0) AS BIGINT) AS goals_conceded
FROM v WINDOW w AS (PARTITION BY season, league, team ORDER BY kickoff, match_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _counts(frame: Window) -> list[Column]:
    return [F.count_if(F.col("result") == r).over(frame).alias(name)
            for r, name in (("W", "wins"), ("D", "draws"), ("L", "losses"))]


def cumulative_results(view: DataFrame) -> DataFrame:
    """Running wins, draws, losses and points (3 per win, 1 per draw)."""
    frame = history(*LEAGUE_HISTORY).rowsBetween(Window.unboundedPreceding, 0)
    out = view.select("match_id", "side", *_counts(frame))
    return out.withColumn("points", 3 * F.col("wins") + F.col("draws"))


def cumulative_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_results(team_matches(spark, tables_dir))


# Reference SQL (DuckDB)
CUMULATIVE_RESULTS_SQL = f"""
WITH v AS ({TEAM_MATCH_VIEW_SQL}),
c AS (SELECT match_id, side,
        CAST(count(*) FILTER (WHERE result = 'W') OVER w AS BIGINT) AS wins,
        CAST(count(*) FILTER (WHERE result = 'D') OVER w AS BIGINT) AS draws,
        CAST(count(*) FILTER (WHERE result = 'L') OVER w AS BIGINT) AS losses
      FROM v WINDOW w AS (PARTITION BY season, league, team ORDER BY kickoff, match_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, 3 * wins + draws AS points FROM c
"""


def recent_form(view: DataFrame, n: int = 5) -> DataFrame:
    """Mean goals and W/D/L counts over the last n matches, per season and
    team with the league ignored."""
    frame = history("season", "team").rowsBetween(-(n - 1), 0)
    return view.select("match_id", "side", F.avg("goals_for").over(frame).alias("avg_goals"), *_counts(frame))


def recent_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_form(team_matches(spark, tables_dir))


# Reference SQL (DuckDB)
RECENT_FORM_SQL = f"""
WITH v AS ({TEAM_MATCH_VIEW_SQL})
SELECT match_id, side, avg(goals_for) OVER w AS avg_goals,
  CAST(count(*) FILTER (WHERE result = 'W') OVER w AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE result = 'D') OVER w AS BIGINT) AS draws,
  CAST(count(*) FILTER (WHERE result = 'L') OVER w AS BIGINT) AS losses
FROM v WINDOW w AS (PARTITION BY season, team ORDER BY kickoff, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def round_blocks(loaded: DataFrame) -> DataFrame:
    """Runs of equal round per league season in kick-off order.

    A new block starts whenever the round differs from the previous match's
    or either is missing, so a postponed match forms its own block. League
    names repeat across countries, so one (season, league) group can hold a
    large share of all matches: positions and the running count of block
    starts come from the distributed helpers in `functions.ranking`, not
    from a window over the whole group. A null league is a group of its own.
    """
    keys = ["season", "league"]
    loaded = checkpointed(loaded)
    placed = positions(loaded, keys, ["kickoff", "match_id"])
    prev = placed.select(*keys, (F.col("pos") + 1).alias("pos"), F.col("turn").alias("_prev_turn"))
    flagged = join_null_safe(placed, prev, keys + ["pos"], "left")
    change = (F.when(F.col("pos") == 1, 0)
              .when(F.col("_prev_turn").isNull() | F.col("turn").isNull() | (F.col("_prev_turn") != F.col("turn")), 1)
              .otherwise(0))
    starts = flagged.withColumn("_change", change).withColumnRenamed("pos", "_p1").drop("_prev_turn", "group_size")
    counted = positions(starts, keys, ["_p1"], sum_of="_change")
    return counted.withColumn("block", (1 + F.col("running__change")).cast("int")).select(*loaded.columns, "block")


def round_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = accepted_matches(tables.match_rows(spark, tables_dir))
    return round_blocks(loaded).select("match_id", "season", "league", "block")


# Reference SQL (DuckDB)
ROUND_BLOCKS_SQL = f"""
WITH l AS ({LOAD_MATCHES_SQL}),
f AS (SELECT match_id, season, league,
        CASE WHEN row_number() OVER w = 1 THEN 0
             WHEN lag(turn) OVER w IS NULL OR turn IS NULL OR lag(turn) OVER w <> turn THEN 1 ELSE 0 END AS ch,
        kickoff
      FROM l WINDOW w AS (PARTITION BY season, league ORDER BY kickoff, match_id))
SELECT match_id, season, league,
       CAST(1 + sum(ch) OVER (PARTITION BY season, league ORDER BY kickoff, match_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS block
FROM f
"""


def team_points(blocks: DataFrame) -> DataFrame:
    """Each team's points at the end of every round block it played in:
    (season, league, team, block, points)."""
    view = team_match_view(blocks, carry=["block"])
    frame = history(*LEAGUE_HISTORY).rowsBetween(Window.unboundedPreceding, 0)
    wins = F.count_if(F.col("result") == "W").over(frame)
    draws = F.count_if(F.col("result") == "D").over(frame)
    return view.withColumn("points", 3 * wins + draws).groupBy("season", "league", "team", "block").agg(
        F.max("points").alias("points"))


def block_ranks(points: DataFrame) -> DataFrame:
    """`rank` of each row of `team_points` among all teams of its league
    season at the end of the block (1, 2, 2, 4).

    A team's points never fall, so it passes every level of points once. Its
    rank is one more than the number of teams that have passed the level
    above its own by then: a running count per level, over at most one row a
    team and the rows that ask.
    """
    before = Window.partitionBy("season", "league", "team").orderBy("block")
    passed = points.withColumn("held", F.lag("points", 1, 0).over(before)).filter(F.col("points") > F.col("held"))
    passed = passed.select("season", "league", F.lit(None).cast(points.schema["team"].dataType).alias("team"), "block",
                           F.explode(F.sequence(F.col("held") + 1, F.col("points"))).alias("level"),
                           F.lit(1).alias("passes"))
    asked = points.select("season", "league", "team", "block", (F.col("points") + 1).alias("level"),
                          F.lit(0).alias("passes"))
    by_level = Window.partitionBy("season", "league", "level").orderBy("block").rangeBetween(
        Window.unboundedPreceding, 0)
    return asked.unionByName(passed).withColumn("rank", (1 + F.sum("passes").over(by_level)).cast("int")).filter(
        F.col("passes") == 0).select("season", "league", "team", "block", "rank")


def league_table(loaded: DataFrame) -> DataFrame:
    """The final table of every league season: (season, league, team, points,
    rank), ranks by points (1, 2, 2, 4)."""
    final = team_points(loaded.withColumn("block", F.lit(1)))
    return join_null_safe(final, block_ranks(final), ["season", "league", "team", "block"]).select(
        "season", "league", "team", "points", "rank")


def league_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league_table(accepted_matches(tables.match_rows(spark, tables_dir)))


def league_standings(loaded: DataFrame) -> DataFrame:
    """Both teams' league ranks at the end of the match's round block."""
    blocks = round_blocks(loaded)
    r = block_ranks(team_points(blocks))
    out = blocks.select("match_id", "season", "league", "block", "team_1", "team_2")
    keys = ["season", "league", "block"]
    with_1 = join_null_safe(out, r.withColumnRenamed("team", "team_1").withColumnRenamed("rank", "rank_1"),
                            keys + ["team_1"], "left")
    with_2 = join_null_safe(with_1, r.withColumnRenamed("team", "team_2").withColumnRenamed("rank", "rank_2"),
                            keys + ["team_2"], "left")
    return with_2.select("match_id", F.col("rank_1").cast("int"), F.col("rank_2").cast("int"))


def league_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league_standings(accepted_matches(tables.match_rows(spark, tables_dir)))


def with_previous(view: DataFrame, values: Column) -> DataFrame:
    """Add `_p`: `values` of each row's team's previous match, any season or league, strictly earlier.

    A strict backward as-of join written as a window: within the team's rows
    ordered by kick-off time, a range frame ending one microsecond before the
    current kick-off; `max_by` on (kickoff, match_id) picks the latest and
    breaks equal kick-offs by the larger id, the same on every run.
    """
    frame = Window.partitionBy("team").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    return view.withColumn("_us", kickoff_micros()).withColumn(
        "_p", F.max_by(values, F.struct("_us", "match_id")).over(frame)).drop("_us")


def previous_match_features(view: DataFrame) -> DataFrame:
    """Each row's team's previous match: its id, kick-off, side and opponent."""
    payload = F.struct(F.col("match_id").alias("id"), F.col("kickoff").alias("k"),
                       F.col("side").alias("s"), F.col("opponent").alias("o"))
    return with_previous(view, payload).select(
        "match_id", "side", F.col("_p.id").alias("prev_match_id"), F.col("_p.k").alias("prev_kickoff"),
        F.col("_p.s").alias("prev_side"), F.col("_p.o").alias("prev_opponent"))


def previous_match_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_match_features(team_matches(spark, tables_dir))


# Reference SQL (DuckDB)
PREVIOUS_MATCH_FEATURES_SQL = f"""
WITH v AS ({TEAM_MATCH_VIEW_SQL}),
c AS (SELECT a.match_id, a.side, b.match_id AS prev_match_id, b.kickoff AS prev_kickoff, b.side AS prev_side,
             b.opponent AS prev_opponent,
             row_number() OVER (PARTITION BY a.match_id, a.side ORDER BY b.kickoff DESC, b.match_id DESC) AS rk
      FROM v a LEFT JOIN v b ON a.team = b.team AND b.kickoff < a.kickoff)
SELECT match_id, side, prev_match_id, prev_kickoff, CAST(prev_side AS INTEGER) AS prev_side, prev_opponent
FROM c WHERE rk = 1
"""
