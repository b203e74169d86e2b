"""Profiling of the stored match table.

Shape, types, fill rates, distinct values, summary statistics and missing
value patterns, as a data team checks a fresh scrape before using it. Every
profile is a single wide aggregation (one aggregate per column, then a small
unpivot of the one result row per group), so the table is read once and no
row is multiplied by the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.core import outcome, positive_or_null, trimmed
from pitchlake.operators.matches import MATCHES_SQL, matches
from pitchlake.sources import tables


def _stack(df: DataFrame, keys: list[str], entries: list[tuple], names: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(*[v.alias(n) for v, n in zip(e, names)]) for e in entries])
    return df.select(*keys, F.inline(arr))


def _is_number(dt: T.DataType) -> bool:
    return isinstance(dt, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType))


# ------------------------------------------------------------- league counts


def league_counts(matches_df: DataFrame) -> DataFrame:
    """Matches per (league, season) at level 0, per league at 1, total at 2.

    A rollup: one shuffle, with partial aggregation before it.
    """
    rolled = matches_df.rollup("league", "season").agg(
        F.count(F.lit(1)).alias("matches"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "league", "season", "matches")


def league_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league_counts(matches(spark, tables_dir))


# Reference SQL (DuckDB)
LEAGUE_COUNTS_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT 0 AS level, league, season, CAST(count(*) AS BIGINT) AS matches FROM m GROUP BY league, season
UNION ALL SELECT 1, league, NULL, CAST(count(*) AS BIGINT) FROM m GROUP BY league
UNION ALL SELECT 2, NULL, NULL, CAST(count(*) AS BIGINT) FROM m
"""


def outcome_totals(matches_df: DataFrame) -> DataFrame:
    """Matches, home wins, draws and away wins (by goals)."""
    w = outcome("goals_1", "goals_2")
    return matches_df.agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(w == 1).alias("home_wins"),
        F.count_if(w == 0).alias("draws"),
        F.count_if(w == 2).alias("away_wins"),
    )


def outcome_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcome_totals(matches(spark, tables_dir))


# Reference SQL (DuckDB)
OUTCOME_TOTALS_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE goals_1 > goals_2) AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE goals_1 = goals_2) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE goals_1 < goals_2) AS BIGINT) AS away_wins
FROM m
"""


# ------------------------------------------------------------ describe stats


def describe_columns(schema: T.StructType) -> list[str]:
    """Numeric columns that are not prices."""
    return [f.name for f in schema.fields if _is_number(f.dataType) and not f.name.startswith("bet_")]


def describe_stats(matches_df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column.

    Quartiles interpolate between order statistics at p(n - 1), as the
    classic describe() does; the exact percentile keeps one counter per
    distinct value, which is small for match statistics.
    """
    cols = describe_columns(matches_df.schema)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                 F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}")]
    wide = matches_df.agg(*aggs)
    entries = [
        (F.lit(c), F.col(f"n{i}"), F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"min{i}"),
         F.col(f"q{i}")[0], F.col(f"q{i}")[1], F.col(f"q{i}")[2], F.col(f"max{i}"))
        for i, c in enumerate(cols)
    ]
    return _stack(wide, [], entries,
                  ["column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"])


def describe_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_stats(matches(spark, tables_dir))


def _describe_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
        f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
        f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM m"
        for c in describe_columns(tables.MATCH_ROWS_SCHEMA)
    ]
    return f"WITH m AS ({MATCHES_SQL})\n" + "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB)
DESCRIBE_STATS_SQL = _describe_sql()


# ------------------------------------------------------------ table profile


def table_profile(rows: DataFrame) -> DataFrame:
    """Per column in table order: type, total rows, filled rows, numeric flag."""
    fields = rows.schema.fields
    wide = rows.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [
        (F.lit(i), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col("rows"), F.col(f"c{i}"),
         F.lit(_is_number(f.dataType)))
        for i, f in enumerate(fields)
    ]
    return _stack(wide, [], entries, ["position", "column", "data_type", "rows", "non_null", "numeric"])


def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_profile(tables.match_rows(spark, tables_dir))


def _table_profile_sql() -> str:
    parts = []
    for i, f in enumerate(tables.MATCH_ROWS_SCHEMA.fields):
        parts.append(
            f"SELECT {i} AS position, '{f.name}' AS column, '{f.dataType.simpleString()}' AS data_type, "
            f"CAST(count(*) AS BIGINT) AS rows, CAST(count({f.name}) AS BIGINT) AS non_null, "
            f"{str(_is_number(f.dataType)).lower()} AS numeric FROM match_rows")
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB)
TABLE_PROFILE_SQL = _table_profile_sql()


# ---------------------------------------------------------- distinct profile


def distinct_profile(matches_df: DataFrame) -> DataFrame:
    """Sorted distinct formations and the number of formations, teams, leagues.

    One distinct on (kind, value) spreads the work; only the distinct
    formations, a short list, meet in the final row.
    """
    pairs = F.array(
        F.struct(F.lit("formation").alias("kind"), F.col("team_1_formation").alias("value")),
        F.struct(F.lit("formation").alias("kind"), F.col("team_2_formation").alias("value")),
        F.struct(F.lit("team").alias("kind"), F.col("team_1").alias("value")),
        F.struct(F.lit("team").alias("kind"), F.col("team_2").alias("value")),
        F.struct(F.lit("league").alias("kind"), F.col("league").alias("value")),
    )
    distinct = matches_df.select(F.inline(pairs)).filter(F.col("value").isNotNull()).distinct()
    return distinct.agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "formation", F.col("value")))).alias("formations"),
        F.count_if(F.col("kind") == "formation").alias("n_formations"),
        F.count_if(F.col("kind") == "team").alias("n_teams"),
        F.count_if(F.col("kind") == "league").alias("n_leagues"),
    )


def distinct_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_profile(matches(spark, tables_dir))


# Reference SQL (DuckDB)
DISTINCT_PROFILE_SQL = f"""
WITH m AS ({MATCHES_SQL}),
f AS (SELECT team_1_formation AS v FROM m UNION SELECT team_2_formation FROM m),
t AS (SELECT team_1 AS v FROM m UNION SELECT team_2 FROM m)
SELECT (SELECT list(v ORDER BY v) FROM f WHERE v IS NOT NULL) AS formations,
       (SELECT CAST(count(v) AS BIGINT) FROM f) AS n_formations,
       (SELECT CAST(count(v) AS BIGINT) FROM t) AS n_teams,
       (SELECT CAST(count(DISTINCT league) AS BIGINT) FROM m) AS n_leagues
"""


# --------------------------------------------------------------- null counts


def _missing(f: T.StructField) -> F.Column:
    c = F.col(f.name)
    if isinstance(f.dataType, T.StringType):
        return c.isNull() | c.rlike(r"^\s*$")
    return c.isNull()


def null_counts(rows: DataFrame) -> DataFrame:
    """Missing cells per season and column (null, or blank text); zeros left out."""
    fields = [f for f in rows.schema.fields if f.name not in ("match_id", "season")]
    wide = rows.groupBy("season").agg(*[F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    entries = [(F.lit(f.name), F.col(f"m{i}")) for i, f in enumerate(fields)]
    return _stack(wide, ["season"], entries, ["column", "missing"]).filter(F.col("missing") > 0)


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(tables.match_rows(spark, tables_dir))


def _null_counts_sql() -> str:
    parts = []
    for f in tables.MATCH_ROWS_SCHEMA.fields:
        if f.name in ("match_id", "season"):
            continue
        cond = f"{f.name} IS NULL"
        if isinstance(f.dataType, T.StringType):
            cond += f" OR regexp_full_match({f.name}, '\\s*')"
        parts.append(f"SELECT season, '{f.name}' AS column, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) "
                     f"AS missing FROM match_rows GROUP BY season")
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE missing > 0"


# Reference SQL (DuckDB)
NULL_COUNTS_SQL = _null_counts_sql()


# ------------------------------------------------------- odds null patterns

ODDS_TRIPLES = [("1x2", ["bet_1", "bet_x", "bet_2"]), ("double_chance", ["bet_1x", "bet_12", "bet_x2"])]


def odds_null_patterns(matches_df: DataFrame) -> DataFrame:
    """Per odds triple: matches missing all three, and each price's own count."""
    aggs = []
    for t, cols in ODDS_TRIPLES:
        nulls = [positive_or_null(c).isNull() for c in cols]
        aggs.append(F.count_if(nulls[0] & nulls[1] & nulls[2]).alias(f"all_{t}"))
        aggs += [F.count_if(n).alias(f"miss_{c}") for n, c in zip(nulls, cols)]
    wide = matches_df.agg(*aggs)
    entries = [(F.lit(t), F.lit(c), F.col(f"all_{t}"), F.col(f"miss_{c}"),
                F.col(f"miss_{c}") != F.col(f"all_{t}")) for t, cols in ODDS_TRIPLES for c in cols]
    return _stack(wide, [], entries, ["triple", "column", "all_missing", "missing", "differs"])


def odds_null_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return odds_null_patterns(matches(spark, tables_dir))


def _odds_null_patterns_sql() -> str:
    parts = []
    for t, cols in ODDS_TRIPLES:
        allm = " AND ".join(f"NOT coalesce({c} > 0, false)" for c in cols)
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS triple, '{c}' AS column, CAST(count(*) FILTER (WHERE {allm}) AS BIGINT) AS all_missing, "
                f"CAST(count(*) FILTER (WHERE NOT coalesce({c} > 0, false)) AS BIGINT) AS missing FROM m")
    return (f"WITH m AS ({MATCHES_SQL}), u AS (" + " UNION ALL ".join(parts)
            + ") SELECT *, missing <> all_missing AS differs FROM u")


# Reference SQL (DuckDB)
ODDS_NULL_PATTERNS_SQL = _odds_null_patterns_sql()


# ----------------------------------------------------------- market coverage


def market_coverage(matches_df: DataFrame, x: int = 3) -> DataFrame:
    """Offered handicap and over prices per match; flag matches below x."""
    hcols = [c for c in matches_df.columns if c.startswith("bet_handicap")]
    ocols = [c for c in matches_df.columns if c.startswith("bet_above_")]

    def offered(cols):
        total = F.lit(0)
        for c in cols:
            total = total + (F.col(c) > 0).cast("int")
        return F.coalesce(total, F.lit(0))

    def offered_null_safe(cols):
        total = F.lit(0)
        for c in cols:
            total = total + F.coalesce((F.col(c) > 0).cast("int"), F.lit(0))
        return total

    out = matches_df.select("match_id", offered_null_safe(hcols).cast("int").alias("handicap_prices"),
                            offered_null_safe(ocols).cast("int").alias("over_prices"))
    return out.withColumn("below", (F.col("handicap_prices") < x) | (F.col("over_prices") < x))


def market_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_coverage(matches(spark, tables_dir))


def _market_coverage_sql() -> str:
    names = [f.name for f in tables.MATCH_ROWS_SCHEMA.fields]
    h = " + ".join(f"CAST(coalesce({c} > 0, false) AS INTEGER)" for c in names if c.startswith("bet_handicap"))
    o = " + ".join(f"CAST(coalesce({c} > 0, false) AS INTEGER)" for c in names if c.startswith("bet_above_"))
    return (f"WITH m AS ({MATCHES_SQL}), c AS (SELECT match_id, CAST({h} AS INTEGER) AS handicap_prices, "
            f"CAST({o} AS INTEGER) AS over_prices FROM m) "
            "SELECT *, handicap_prices < 3 OR over_prices < 3 AS below FROM c")


# Reference SQL (DuckDB)
MARKET_COVERAGE_SQL = _market_coverage_sql()


# ----------------------------------------------------- approximate profiles


def approx_distinct_profile(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct teams, ids and formations per season and league.

    HyperLogLog sketches per column are merged (team_1 with team_2, home with
    away formations), so no row is duplicated to count two columns together.
    """
    rows = rows.withColumn("match_id", trimmed("match_id"))

    def sketch(c):
        return F.hll_sketch_agg(c, lg_k)

    agg = rows.groupBy("season", "league").agg(
        sketch("team_1").alias("t1"), sketch("team_2").alias("t2"), sketch("match_id").alias("ids"),
        sketch("team_1_formation").alias("f1"), sketch("team_2_formation").alias("f2"))
    return agg.select(
        "season", "league",
        F.hll_sketch_estimate(F.hll_union("t1", "t2", True)).alias("teams"),
        F.hll_sketch_estimate("ids").alias("match_ids"),
        F.hll_sketch_estimate(F.hll_union("f1", "f2", True)).alias("formations"),
    )


def approx_distinct_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_profile(tables.match_rows(spark, tables_dir))


QUANTILE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def quantile_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.DoubleType) and not f.name.startswith("bet_")]


def approx_stat_quantiles(matches_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of every statistic per season.

    Greenwald-Khanna summaries merge across tasks; rank error is about
    n / accuracy, far inside 1% of n.
    """
    cols = quantile_columns(matches_df.schema)
    wide = matches_df.groupBy("season").agg(
        *[F.percentile_approx(c, QUANTILE_PROBS, accuracy).alias(f"q{i}") for i, c in enumerate(cols)])
    entries = [(F.lit(c), F.lit(p), F.col(f"q{i}")[j])
               for i, c in enumerate(cols) for j, p in enumerate(QUANTILE_PROBS)]
    return _stack(wide, ["season"], entries, ["column", "p", "value"]).filter(F.col("value").isNotNull())


def approx_stat_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_stat_quantiles(matches(spark, tables_dir))
