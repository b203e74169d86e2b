"""Teams' average statistics over their last few matches, as form known before kick-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.operators.cleaning import NORMALIZE_POSSESSION_SQL, normalize_possession_job
from pitchlake.operators.matches import KEPT_ROWS_SQL, accepted_matches
from pitchlake.sources import tables

SPANS = (1, 3, 5)
AVERAGED_STATS = ["possession", "goal_chances", "shots_on_target", "shots_off_target", "offsides", "goalkeeper_saves",
                  "fouls", "red_cards", "attacks", "dangerous_attacks"]


def recent_stat_averages(loaded: DataFrame, possession: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per match, side and span: means of the team's own statistics over at most `span` of its latest earlier matches.

    Earlier means a kick-off strictly before this one, in any season or league and on either side; among equal kick-offs
    the larger match id is the later match. `matches` counts them; a mean leaves out nulls and is null if none is left.
    `loaded` is the validated match table, `possession` has each match's adjusted pair.

    Matches of one team at the same kick-off have the same past, so frames of rows before the first of them serve all.
    """
    rows = loaded.drop("possession_1", "possession_2").join(possession, "match_id", "left")
    view = rows.select("match_id", "kickoff", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"team_{side}").alias("team"),
                 *[F.col(f"{stat}_{side}").cast("double").alias(stat) for stat in AVERAGED_STATS]) for side in (1, 2)])))
    past = Window.partitionBy("team").orderBy("kickoff", "match_id", "side")
    averages = view.select("match_id", "side", "team", "kickoff", *[
        F.struct(F.lit(span).alias("span"), F.count(F.lit(1)).over(past.rowsBetween(-span, -1)).cast("int").alias("matches"),
                 *[F.avg(stat).over(past.rowsBetween(-span, -1)).alias(stat) for stat in AVERAGED_STATS]).alias(f"last_{span}")
        for span in spans])
    together = Window.partitionBy("team", "kickoff").orderBy("match_id", "side")
    return averages.select("match_id", "side", F.array(*[F.first(f"last_{span}").over(together) for span in spans]).alias(
        "spans")).select("match_id", "side", F.inline("spans"))


def recent_stat_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = accepted_matches(tables.match_rows(spark, tables_dir))
    return recent_stat_averages(loaded, normalize_possession_job(spark, tables_dir))


_SIDES = " UNION ALL ".join(
    f"SELECT match_id, {side} AS side, kickoff, team_{side} AS team, p.possession_{side} AS possession, "
    + ", ".join(f"best.{stat}_{side} AS {stat}" for stat in AVERAGED_STATS[1:]) + " FROM timed AS best JOIN p USING (match_id)"
    for side in (1, 2))

# Reference SQL (DuckDB): every pair of a team's match and an earlier one, numbered from the latest.
RECENT_STAT_AVERAGES_SQL = f"""
{KEPT_ROWS_SQL},
timed AS (SELECT *, coalesce(try_strptime(date, '%d.%m.%Y %H:%M'), try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS kickoff
          FROM best),
p AS ({NORMALIZE_POSSESSION_SQL}),
v AS ({_SIDES}),
pairs AS (SELECT a.match_id AS id, a.side AS own_side, b.*,
                 row_number() OVER (PARTITION BY a.match_id, a.side
                                    ORDER BY b.kickoff DESC, b.match_id DESC, b.side DESC) AS nth
          FROM v a JOIN v b ON a.team = b.team AND b.kickoff < a.kickoff)
SELECT v.match_id, v.side, s.span, CAST(count(pairs.nth) AS INTEGER) AS matches,
       {", ".join(f"avg(pairs.{stat}) AS {stat}" for stat in AVERAGED_STATS)}
FROM v CROSS JOIN (VALUES {", ".join(f"({span})" for span in SPANS)}) AS s(span)
LEFT JOIN pairs ON pairs.id = v.match_id AND pairs.own_side = v.side AND pairs.nth <= s.span
GROUP BY ALL
"""
