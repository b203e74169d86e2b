"""Imputation of missing match values.

Each fill takes a group statistic (mean, median or mode) over matches of the
same season and the same team on the same side, or over a coarser group, and
puts it into cells that are missing; present cells are never changed.

Every fill is written as aggregate-then-join rather than as a window: the
aggregation is partial (map-side) so a hot group costs nothing extra, and
the join back on the group keys is a plain equi-join that adaptive execution
can broadcast when the aggregate is small or split when a key is skewed.
Null group keys never match, so rows with a null team or result get no group
value, as intended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.core import blank_to_null, outcome
from pitchlake.functions.lineups import SLOTS
from pitchlake.functions.ranking import join_null_safe, positions
from pitchlake.operators import cleaning
from pitchlake.operators.matches import MATCHES_SQL, matches
from pitchlake.session import checkpointed
from pitchlake.sources.tables import MAIN_ODDS


def fill_from_groups(df: DataFrame, keys: list[str], columns: list[str], stat, suffix: str = "_g") -> DataFrame:
    """Coalesce each column with `stat(column)` over its group of `keys`."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    groups = df.filter(present).groupBy(*keys).agg(*[stat(c).alias(c + suffix) for c in columns])
    joined = df.join(groups, keys, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(c + suffix)) for c in columns}).drop(
        *[c + suffix for c in columns])


# ---------------------------------------------------------------- possession


def impute_team_mean(parsed: DataFrame) -> DataFrame:
    """Missing possession from the team's own mean on that side in the season.

    A null team gets 50; a team without any value on that side stays null
    (the pair normalisation settles it later).
    """
    out = fill_from_groups(parsed, ["season", "team_1"], ["possession_1"], F.avg)
    out = fill_from_groups(out, ["season", "team_2"], ["possession_2"], F.avg)
    return out.withColumns({
        "possession_1": F.when(F.col("team_1").isNull() & F.col("possession_1").isNull(), F.lit(50.0))
        .otherwise(F.col("possession_1")),
        "possession_2": F.when(F.col("team_2").isNull() & F.col("possession_2").isNull(), F.lit(50.0))
        .otherwise(F.col("possession_2")),
    })


def impute_team_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = cleaning.possession_values(matches(spark, tables_dir))
    return impute_team_mean(parsed).select("match_id", "possession_1", "possession_2")


_POSS = "TRY_CAST(NULLIF(regexp_replace({c}, '[%\\s]', '', 'g'), '') AS DOUBLE)"

# Reference SQL (DuckDB)
IMPUTE_TEAM_MEAN_SQL = f"""
WITH m AS ({MATCHES_SQL}),
p AS (SELECT match_id, season, team_1, team_2, {_POSS.format(c='possession_1')} AS p1,
             {_POSS.format(c='possession_2')} AS p2 FROM m),
h AS (SELECT season, team_1, avg(p1) AS a1 FROM p WHERE team_1 IS NOT NULL GROUP BY ALL),
a AS (SELECT season, team_2, avg(p2) AS a2 FROM p WHERE team_2 IS NOT NULL GROUP BY ALL)
SELECT p.match_id,
       CASE WHEN p.p1 IS NOT NULL THEN p.p1 WHEN p.team_1 IS NULL THEN 50.0 ELSE h.a1 END AS possession_1,
       CASE WHEN p.p2 IS NOT NULL THEN p.p2 WHEN p.team_2 IS NULL THEN 50.0 ELSE a.a2 END AS possession_2
FROM p LEFT JOIN h ON p.season = h.season AND p.team_1 = h.team_1
       LEFT JOIN a ON p.season = a.season AND p.team_2 = a.team_2
"""


# ----------------------------------------------------------------- statistics

# Statistics filled with the team median, then 0 (red cards go straight to 0).
MEDIAN_STATS = ["fouls", "offsides", "goal_chances", "shots_on_target", "shots_off_target",
                "goalkeeper_saves", "attacks", "dangerous_attacks"]


def impute_team_median(matches_df: DataFrame) -> DataFrame:
    out = fill_from_groups(matches_df, ["season", "team_1"], [f"{s}_1" for s in MEDIAN_STATS], F.median)
    out = fill_from_groups(out, ["season", "team_2"], [f"{s}_2" for s in MEDIAN_STATS], F.median)
    filled = {f"{s}_{n}": F.coalesce(F.col(f"{s}_{n}"), F.lit(0.0)) for s in MEDIAN_STATS for n in (1, 2)}
    filled.update({f"red_cards_{n}": F.coalesce(F.col(f"red_cards_{n}"), F.lit(0.0)) for n in (1, 2)})
    return out.withColumns(filled)


def _median_columns() -> list[str]:
    return [f"{s}_{n}" for s in MEDIAN_STATS for n in (1, 2)] + ["red_cards_1", "red_cards_2"]


def impute_team_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_team_median(matches(spark, tables_dir)).select("match_id", *_median_columns())


def _impute_team_median_sql() -> str:
    h = ", ".join(f"median({s}_1) AS {s}_1" for s in MEDIAN_STATS)
    a = ", ".join(f"median({s}_2) AS {s}_2" for s in MEDIAN_STATS)
    cols = []
    for c in _median_columns():
        if c.startswith("red_cards"):
            cols.append(f"coalesce(m.{c}, 0.0) AS {c}")
        else:
            src = "h" if c.endswith("_1") else "a"
            cols.append(f"coalesce(m.{c}, {src}.{c}, 0.0) AS {c}")
    return f"""
WITH m AS ({MATCHES_SQL}),
h AS (SELECT season, team_1, {h} FROM m WHERE team_1 IS NOT NULL GROUP BY season, team_1),
a AS (SELECT season, team_2, {a} FROM m WHERE team_2 IS NOT NULL GROUP BY season, team_2)
SELECT m.match_id, {', '.join(cols)}
FROM m LEFT JOIN h ON m.season = h.season AND m.team_1 = h.team_1
       LEFT JOIN a ON m.season = a.season AND m.team_2 = a.team_2
"""


# Reference SQL (DuckDB)
IMPUTE_TEAM_MEDIAN_SQL = _impute_team_median_sql()


# ----------------------------------------------------------------- formations


def impute_team_mode(matches_df: DataFrame) -> DataFrame:
    """Missing formation from the team's most common one on that side in the
    season (ties to the smallest string); blank counts as missing."""
    cleaned = matches_df.withColumns({
        "team_1_formation": blank_to_null("team_1_formation"),
        "team_2_formation": blank_to_null("team_2_formation"),
    })

    def mode(c: str) -> Column:
        return F.mode(c, True)

    out = fill_from_groups(cleaned, ["season", "team_1"], ["team_1_formation"], mode)
    return fill_from_groups(out, ["season", "team_2"], ["team_2_formation"], mode)


def impute_team_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_team_mode(matches(spark, tables_dir)).select("match_id", "team_1_formation", "team_2_formation")


# Reference SQL (DuckDB)
IMPUTE_TEAM_MODE_SQL = f"""
WITH m AS (SELECT * REPLACE (CASE WHEN trim(team_1_formation) <> '' THEN team_1_formation END AS team_1_formation,
                             CASE WHEN trim(team_2_formation) <> '' THEN team_2_formation END AS team_2_formation)
           FROM ({MATCHES_SQL})),
c1 AS (SELECT season, team_1, team_1_formation AS f, count(*) AS n FROM m
       WHERE team_1 IS NOT NULL AND team_1_formation IS NOT NULL GROUP BY ALL),
h AS (SELECT season, team_1, f FROM (SELECT *, row_number() OVER (PARTITION BY season, team_1 ORDER BY n DESC, f) rk
                                      FROM c1) WHERE rk = 1),
c2 AS (SELECT season, team_2, team_2_formation AS f, count(*) AS n FROM m
       WHERE team_2 IS NOT NULL AND team_2_formation IS NOT NULL GROUP BY ALL),
a AS (SELECT season, team_2, f FROM (SELECT *, row_number() OVER (PARTITION BY season, team_2 ORDER BY n DESC, f) rk
                                      FROM c2) WHERE rk = 1)
SELECT m.match_id, coalesce(m.team_1_formation, h.f) AS team_1_formation,
       coalesce(m.team_2_formation, a.f) AS team_2_formation
FROM m LEFT JOIN h ON m.season = h.season AND m.team_1 = h.team_1
       LEFT JOIN a ON m.season = a.season AND m.team_2 = a.team_2
"""


# -------------------------------------------------------------------- ratings


def side_ratings(matches_df: DataFrame) -> DataFrame:
    """One row per match and side: keys for the rating fills and 11 slots.

    Null ratings become eleven null slots so every fill works slot by slot.
    """
    keys = [F.col(c) for c in ("season", "goals_1", "goals_2", "team_1", "team_2")]
    expanded = cleaning.expand_lineups(
        matches_df.select("match_id", *keys, outcome("goals_1", "goals_2").alias("winner"),
                          *[c for c in matches_df.columns if "_line_" in c or c.endswith("_formation")]),
        keep=["season", "goals_1", "goals_2", "team_1", "team_2", "winner"])
    empty = F.array_repeat(F.lit(None).cast("double"), SLOTS)
    return expanded.select(
        "match_id", "side", "season",
        F.when(F.col("side") == 1, F.col("team_1")).otherwise(F.col("team_2")).alias("team"),
        "winner", "goals_1", "goals_2",
        *[F.coalesce(F.col("ratings"), empty)[k].alias(f"s{k}") for k in range(SLOTS)],
    )


def _slots() -> list[str]:
    return [f"s{k}" for k in range(SLOTS)]


def _as_array(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.select("match_id", "side", *(extra or []), F.array(*_slots()).alias("ratings"))


def fill_ratings_by_result(rows: DataFrame) -> DataFrame:
    """Slot mean of the same team, side, result and season."""
    return fill_from_groups(rows, ["season", "side", "team", "winner"], _slots(), F.avg)


def noise(seed: int, k: int) -> Column:
    """Deterministic noise in {-0.3, -0.2, ..., 0.3} per (seed, match, side, slot)."""
    h = F.xxhash64(F.lit(seed), F.col("match_id"), F.col("side"), F.lit(k))
    return (F.pmod(h, F.lit(7)) - 3) / 10.0


def _clip(c: Column) -> Column:
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(10.0)))


def fill_ratings_by_scoreline(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Slot mode of the same side, result, score and season plus noise on the
    filled cells only; then every present slot is clipped to 0-10."""
    keys = ["season", "side", "winner", "goals_1", "goals_2"]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    modes = rows.filter(present).groupBy(*keys).agg(*[F.mode(c, True).alias(c + "_m") for c in _slots()])
    joined = rows.join(modes, keys, "left")
    filled = {
        c: _clip(F.coalesce(F.col(c), F.round(F.col(c + "_m") + noise(seed, k), 1)))
        for k, c in enumerate(_slots())
    }
    return joined.withColumns(filled).drop(*[c + "_m" for c in _slots()])


def season_medians(rows: DataFrame) -> DataFrame:
    """Exact median of every rating slot per season and side.

    Values are counted first. Running counts over the distinct values, which
    may lie in many tasks, show where the middle one or two are.
    """
    keys = ["season", "side", "slot"]
    values = rows.select("season", "side", F.inline(F.array(*[
        F.struct(F.lit(c).alias("slot"), F.col(c).alias("value")) for c in _slots()]))).filter(
        F.col("value").isNotNull())
    counts = checkpointed(values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")))
    totals = F.broadcast(counts.groupBy(*keys).agg(F.sum("n").alias("total")))  # 22 rows a season
    placed = join_null_safe(positions(counts, keys, ["value"], sum_of="n"), totals, keys)

    def holds(place: Column) -> Column:
        return (F.col("running_n") >= place) & (F.col("running_n") - F.col("n") < place)

    total = F.col("total")
    middle = {c: (F.max(F.when((F.col("slot") == c) & holds(F.floor((total + 1) / 2)), F.col("value")))
                  + F.max(F.when((F.col("slot") == c) & holds(F.ceil((total + 1) / 2)), F.col("value")))) / 2
              for c in _slots()}
    return placed.groupBy("season", "side").agg(*[m.alias(c + "_m") for c, m in middle.items()])


def fill_ratings_by_season_median(rows: DataFrame) -> DataFrame:
    medians = F.broadcast(season_medians(rows))  # two rows a season
    return join_null_safe(rows, medians, ["season", "side"], "left").withColumns(
        {c: F.coalesce(c, c + "_m") for c in _slots()}).drop(*[c + "_m" for c in _slots()])


def impute_rating_by_result_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _as_array(fill_ratings_by_result(side_ratings(matches(spark, tables_dir))))


def impute_rating_by_scoreline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = fill_ratings_by_result(checkpointed(side_ratings(matches(spark, tables_dir))))
    return _as_array(fill_ratings_by_scoreline(rows))


def impute_season_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fill reads its input twice (group statistic and join back), so
    the side rows are checkpointed once instead of being rebuilt per branch."""
    rows = checkpointed(side_ratings(matches(spark, tables_dir)))
    rows = fill_ratings_by_scoreline(fill_ratings_by_result(rows))
    return _as_array(fill_ratings_by_season_median(rows))


# ----------------------------------------------------------------------- odds


def _inverse_sum(a: str, b: str) -> Column:
    return F.round(1 / (1 / F.col(a) + 1 / F.col(b)), 2)


def derive_double_chance_odds(clean_odds: DataFrame) -> DataFrame:
    """A missing double-chance price from its two single prices:
    1 / (1/a + 1/b), rounded to 2 places. Input prices are already cleaned
    (not positive means null)."""
    return clean_odds.withColumns({
        "bet_1x": F.coalesce(F.col("bet_1x"), _inverse_sum("bet_1", "bet_x")),
        "bet_12": F.coalesce(F.col("bet_12"), _inverse_sum("bet_1", "bet_2")),
        "bet_x2": F.coalesce(F.col("bet_x2"), _inverse_sum("bet_x", "bet_2")),
    })


def derive_single_odds(with_double_chance: DataFrame) -> DataFrame:
    """Missing 1X2 prices from all three double-chance prices.

    With A = 1/1X, B = 1/12, C = 1/X2 the implied probabilities are home
    x = (A + B - C) / 2, draw A - x, away B - x; a price is 1/p rounded to 2
    places, or null when p is not positive.
    """
    a, b, c = 1 / F.col("bet_1x"), 1 / F.col("bet_12"), 1 / F.col("bet_x2")
    home = (a + b - c) / 2
    probs = {"bet_1": home, "bet_x": a - home, "bet_2": b - home}
    all_three = F.col("bet_1x").isNotNull() & F.col("bet_12").isNotNull() & F.col("bet_x2").isNotNull()
    return with_double_chance.withColumns({
        k: F.coalesce(F.col(k), F.when(all_three & (p > 0), F.round(1 / p, 2))) for k, p in probs.items()
    })


def impute_odds_team_mean(odds: DataFrame) -> DataFrame:
    """Remaining gaps in the six prices: home team's season mean, then the
    away team's season mean of the partly filled column."""
    out = fill_from_groups(odds, ["season", "team_1"], MAIN_ODDS, F.avg)
    return fill_from_groups(out, ["season", "team_2"], MAIN_ODDS, F.avg)


def recovered_odds(matches_df: DataFrame) -> DataFrame:
    """All three odds steps in order: clean, double chance, singles, team means."""
    cleaned = cleaning.null_invalid_odds(matches_df, MAIN_ODDS)
    return impute_odds_team_mean(derive_single_odds(derive_double_chance_odds(cleaned)))


def derive_double_chance_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaning.null_invalid_odds(matches(spark, tables_dir), MAIN_ODDS)
    return derive_double_chance_odds(cleaned).select("match_id", "bet_1x", "bet_12", "bet_x2")


def derive_single_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaning.null_invalid_odds(matches(spark, tables_dir), MAIN_ODDS)
    return derive_single_odds(derive_double_chance_odds(cleaned)).select("match_id", "bet_1", "bet_x", "bet_2")


def impute_odds_team_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovered_odds(matches(spark, tables_dir)).select("match_id", *MAIN_ODDS)


_CLEAN_ODDS = ", ".join(f"CASE WHEN {c} > 0 THEN {c} END AS {c}" for c in MAIN_ODDS)
_DC_SQL = f"""
c AS (SELECT match_id, season, team_1, team_2, {_CLEAN_ODDS} FROM m),
d AS (SELECT * REPLACE (
        coalesce(bet_1x, round(1 / (1 / bet_1 + 1 / bet_x), 2)) AS bet_1x,
        coalesce(bet_12, round(1 / (1 / bet_1 + 1 / bet_2), 2)) AS bet_12,
        coalesce(bet_x2, round(1 / (1 / bet_x + 1 / bet_2), 2)) AS bet_x2) FROM c),
pr AS (SELECT *, (1 / bet_1x + 1 / bet_12 - 1 / bet_x2) / 2 AS ph FROM d),
s AS (SELECT * EXCLUDE (ph) REPLACE (
        coalesce(bet_1, CASE WHEN ph > 0 THEN round(1 / ph, 2) END) AS bet_1,
        coalesce(bet_x, CASE WHEN 1 / bet_1x - ph > 0 THEN round(1 / (1 / bet_1x - ph), 2) END) AS bet_x,
        coalesce(bet_2, CASE WHEN 1 / bet_12 - ph > 0 THEN round(1 / (1 / bet_12 - ph), 2) END) AS bet_2)
      FROM pr)
"""

# Reference SQL (DuckDB)
DERIVE_DOUBLE_CHANCE_ODDS_SQL = f"WITH m AS ({MATCHES_SQL}), {_DC_SQL} SELECT match_id, bet_1x, bet_12, bet_x2 FROM d"

# Reference SQL (DuckDB)
DERIVE_SINGLE_ODDS_SQL = f"WITH m AS ({MATCHES_SQL}), {_DC_SQL} SELECT match_id, bet_1, bet_x, bet_2 FROM s"


def _odds_team_mean_sql() -> str:
    havg = ", ".join(f"avg({c}) AS {c}" for c in MAIN_ODDS)
    f1 = ", ".join(f"coalesce(s.{c}, h.{c}) AS {c}" for c in MAIN_ODDS)
    f2 = ", ".join(f"coalesce(f.{c}, a.{c}) AS {c}" for c in MAIN_ODDS)
    return f"""
WITH m AS ({MATCHES_SQL}), {_DC_SQL},
h AS (SELECT season, team_1, {havg} FROM s WHERE team_1 IS NOT NULL GROUP BY season, team_1),
f AS (SELECT s.match_id, s.season, s.team_2, {f1} FROM s LEFT JOIN h ON s.season = h.season AND s.team_1 = h.team_1),
a AS (SELECT season, team_2, {havg} FROM f WHERE team_2 IS NOT NULL GROUP BY season, team_2)
SELECT f.match_id, {f2} FROM f LEFT JOIN a ON f.season = a.season AND f.team_2 = a.team_2
"""


# Reference SQL (DuckDB)
IMPUTE_ODDS_TEAM_MEAN_SQL = _odds_team_mean_sql()
