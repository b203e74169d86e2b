"""Tell apart competitions that share a league name.

The stored table drops the country, so leagues of two countries can have one
name. Teams that met, directly or through a chain of other matches of the same
season and league name, belong to one competition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.components import components
from pitchlake.operators.matches import LOAD_MATCHES_SQL, load_matches
from pitchlake.session import checkpointed
from pitchlake.sources import tables


def split_namesake_leagues(matches_df: DataFrame) -> DataFrame:
    """(match_id, season, league, competition, teams, matches) for every match.

    competition is its smallest team name, teams and matches its numbers of each. A null league is a name of its own."""
    team = {n: F.struct("season", "league", F.col(f"team_{n}").alias("team")) for n in (1, 2)}
    met = checkpointed(matches_df.select("match_id", team[1].alias("a"), team[2].alias("b")))
    groups = checkpointed(components(met.select("a", "b").distinct()))
    placed = met.join(groups, F.col("a") == F.col("node"), "left").select(
        "match_id", "a", F.coalesce("component", "a").alias("group"))
    played = placed.groupBy("group").agg(F.count(F.lit(1)).alias("matches"))
    members = groups.groupBy(F.col("component").alias("member_of")).agg(F.count(F.lit(1)).alias("teams"))
    sizes = played.join(members, F.col("group") == F.col("member_of"), "left").select(
        F.col("group").alias("sized"), "matches", F.coalesce("teams", F.lit(1)).alias("teams"))
    return placed.join(sizes, F.col("group") == F.col("sized")).select(
        "match_id", "a.season", "a.league", F.col("group.team").alias("competition"), "teams", "matches")


def split_namesake_leagues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_namesake_leagues(load_matches(tables.match_rows(spark, tables_dir)))


# Reference SQL (DuckDB): follow the matches from every team.
SPLIT_NAMESAKE_LEAGUES_SQL = f"""
WITH RECURSIVE m AS ({LOAD_MATCHES_SQL}),
met AS (SELECT season, league, team_1 AS a, team_2 AS b FROM m UNION SELECT season, league, team_2, team_1 FROM m),
reached AS (SELECT season, league, a, a AS b FROM met
            UNION
            SELECT r.season, r.league, r.a, t.b FROM reached r JOIN met t
            ON r.b = t.a AND r.season IS NOT DISTINCT FROM t.season AND r.league IS NOT DISTINCT FROM t.league),
named AS (SELECT season, league, a AS team, min(b) AS competition, count(*) AS teams FROM reached
          GROUP BY season, league, a)
SELECT match_id, m.season, m.league, competition, teams,
       count(*) OVER (PARTITION BY m.season, m.league, competition) AS matches
FROM m JOIN named n ON m.team_1 = n.team AND m.season IS NOT DISTINCT FROM n.season
     AND m.league IS NOT DISTINCT FROM n.league
"""
