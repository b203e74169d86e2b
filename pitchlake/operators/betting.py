"""Bet settlement and profit analytics.

Every stored price is treated as a flat unit-stake bet: a win returns
round(odds - 1, 2), anything else loses the stake. From the settled bets the
jobs below find where the money was made: per odds bin and season, the best
contiguous odds band of each market, the leagues that lose inside it, and the
line markets (over/under and handicap) per line.

Scale notes. Settlement is map-only (one pass over the match table, no join:
prices and goals live in the same row). Bin, league and line profits are
plain partial aggregations. The best band needs positions of bets in odds
order within a market; with only six markets a window per market would put a
sixth of all bets in one task, so positions come from a range-partitioned
global sort plus per-partition offsets instead (see `_positions`).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.core import outcome, positive_or_null
from pitchlake.operators.matches import MATCHES_SQL, matches
from pitchlake.session import checkpointed

# Result markets: name, price column, winning result codes (1 home, 0 draw, 2 away).
RESULT_MARKETS = [
    ("1", "bet_1", [1]),
    ("X", "bet_x", [0]),
    ("2", "bet_2", [2]),
    ("1X", "bet_1x", [1, 0]),
    ("12", "bet_12", [1, 2]),
    ("X2", "bet_x2", [0, 2]),
]


def _profit(won: F.Column, odds: F.Column) -> F.Column:
    return F.when(won, F.round(odds - 1, 2)).otherwise(F.lit(-1.0))


# ---------------------------------------------------------------- result bets


def settle_result_bets(matches_df: DataFrame) -> DataFrame:
    """One settled bet per match and result market with a positive price.

    The winner comes from the goals (the stored winner column is not trusted);
    matches without both goals are not settled.
    """
    bets = F.array(
        *[
            F.struct(F.lit(name).alias("market"), positive_or_null(price).alias("odds"),
                     F.array(*[F.lit(v) for v in wins]).alias("wins"))
            for name, price, wins in RESULT_MARKETS
        ]
    )
    settled = (
        matches_df.select("match_id", "season", "league",
                          outcome("goals_1", "goals_2").alias("winner"),
                          F.inline(bets))
        .filter(F.col("odds").isNotNull() & F.col("winner").isNotNull())
        .withColumn("won", F.array_contains("wins", F.col("winner")))
    )
    return settled.select(
        "match_id", "season", "league", "market", "odds", "won",
        _profit(F.col("won"), F.col("odds")).alias("profit"),
    )


def settle_result_bets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settle_result_bets(matches(spark, tables_dir))


_RESULT_UNION = "\n  UNION ALL ".join(
    f"SELECT match_id, season, league, '{name}' AS market, CASE WHEN {price} > 0 THEN {price} END AS odds, "
    f"winner IN ({', '.join(str(v) for v in wins)}) AS won, winner FROM b"
    for name, price, wins in RESULT_MARKETS
)

# Reference SQL (DuckDB): every settled result-market bet.
SETTLE_RESULT_BETS_SQL = f"""
WITH m AS ({MATCHES_SQL}),
b AS (SELECT * EXCLUDE (winner), CASE WHEN goals_1 > goals_2 THEN 1 WHEN goals_1 = goals_2 THEN 0
                     WHEN goals_1 < goals_2 THEN 2 END AS winner FROM m)
SELECT match_id, season, league, market, odds, won,
       CASE WHEN won THEN round(odds - 1, 2) ELSE -1.0 END AS profit
FROM ({_RESULT_UNION}) u
WHERE odds IS NOT NULL AND winner IS NOT NULL
"""


# ------------------------------------------------------------------ odds bins


def _cents(x: float) -> int:
    return int(round(x * 100))


def odds_bin_profit(bets: DataFrame, market: str = "1", range_min: float = 1.0,
                    range_max: float = 3.0, step: float = 0.2) -> DataFrame:
    """Wins, losses and mean profit per season and odds bin of one market.

    Bin k covers (lo, hi] with lo = range_min + k * step, bin 0 also holds
    range_min itself. Edges are computed in integer cents, so no float drift
    moves a bet across an edge. Every season with a bet of the market gets all
    bins; empty bins are zeros.
    """
    lo_c, hi_c, step_c = _cents(range_min), _cents(range_max), _cents(step)
    n_bins = -(-(hi_c - lo_c) // step_c)
    of_market = bets.filter(F.col("market") == market)
    cents = F.round(F.col("odds") * 100).cast("long")
    in_range = of_market.withColumn("c", cents).filter(F.col("c").between(lo_c, hi_c))
    binned = in_range.withColumn(
        "bin", F.when(F.col("c") == lo_c, F.lit(0)).otherwise(
            F.floor((F.col("c") - lo_c - 1) / step_c)).cast("int")
    )
    stats = binned.groupBy("season", "bin").agg(
        F.count_if(F.col("won")).alias("wins"),
        F.count_if(~F.col("won")).alias("losses"),
        F.avg("profit").alias("mean_profit"),
    )
    grid = of_market.select("season").distinct().select(
        "season", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    return grid.join(stats, ["season", "bin"], "left").select(
        "season",
        F.col("bin").cast("int").alias("bin"),
        ((F.lit(lo_c) + F.col("bin") * step_c) / 100.0).alias("lo"),
        ((F.lit(lo_c) + (F.col("bin") + 1) * step_c) / 100.0).alias("hi"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("losses", F.lit(0)).cast("long").alias("losses"),
        F.coalesce("mean_profit", F.lit(0.0)).alias("mean_profit"),
    )


def odds_bin_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return odds_bin_profit(settle_result_bets_job(spark, tables_dir))


# Reference SQL (DuckDB): bins of market '1' from 1.00 to 3.00 in steps of 0.20.
ODDS_BIN_PROFIT_SQL = f"""
WITH bets AS ({SETTLE_RESULT_BETS_SQL}),
mk AS (SELECT *, CAST(round(odds * 100) AS BIGINT) AS c FROM bets WHERE market = '1'),
binned AS (SELECT *, CASE WHEN c = 100 THEN 0 ELSE (c - 101) // 20 END AS bin
           FROM mk WHERE c BETWEEN 100 AND 300),
stats AS (SELECT season, bin, count(*) FILTER (WHERE won) AS wins,
                 count(*) FILTER (WHERE NOT won) AS losses, avg(profit) AS mean_profit
          FROM binned GROUP BY season, bin),
grid AS (SELECT s.season, b.bin FROM (SELECT DISTINCT season FROM mk) s,
         (SELECT range AS bin FROM range(0, 10)) b)
SELECT g.season, CAST(g.bin AS INTEGER) AS bin, (100 + g.bin * 20) / 100.0 AS lo,
       (100 + (g.bin + 1) * 20) / 100.0 AS hi,
       CAST(coalesce(wins, 0) AS BIGINT) AS wins, CAST(coalesce(losses, 0) AS BIGINT) AS losses,
       coalesce(mean_profit, 0.0) AS mean_profit
FROM grid g LEFT JOIN stats s ON g.season = s.season AND g.bin = s.bin
"""


# ------------------------------------------------------------------ best band


def _rounded_mean_3(total_cents: F.Column, n: F.Column) -> F.Column:
    """Mean of profits given in cents, rounded to 3 places half away from zero.

    Done in integers (thousandths = 10 * total / n) so the comparison between
    runs is exact and independent of summation order.
    """
    a = F.abs(total_cents) * 20 + n
    q = F.floor(a / (n * 2))
    return F.signum(total_cents) * q / 1000.0


def _positions(bets: DataFrame) -> DataFrame:
    """Add `pos`, the 1-based position of each bet in (odds, match_id) order
    within its market, and `cum`, the running profit in cents up to it.

    A range-partitioned sort spreads even one huge market (or one heavily
    used price) over many tasks; each partition then gets its offset from the
    row counts and profit sums of the partitions before it, a table with one
    row per partition that is broadcast back.
    """
    keyed = bets.withColumn("cents", F.round(F.col("profit") * 100).cast("long"))
    ordered = keyed.repartitionByRange("market", "odds", "match_id").sortWithinPartitions(
        "market", "odds", "match_id")
    tagged = checkpointed(ordered.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_rid", 33)))
    running = Window.partitionBy("_part", "market").orderBy("_rid").rowsBetween(
        Window.unboundedPreceding, 0)
    local = tagged.withColumn("_lpos", F.count(F.lit(1)).over(running)).withColumn(
        "_lcum", F.sum("cents").over(running))
    sizes = tagged.groupBy("_part", "market").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cents").alias("_s"))
    before = Window.partitionBy("market").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "market",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos0"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_cum0"),
    )
    return local.join(F.broadcast(offsets), ["_part", "market"]).select(
        *bets.columns, "cents",
        (F.col("_pos0") + F.col("_lpos")).alias("pos"),
        (F.col("_cum0") + F.col("_lcum")).alias("cum"),
    )


def best_odds_band(bets: DataFrame, fraction: float = 0.2, range_min: float | None = None,
                   range_max: float | None = None) -> DataFrame:
    """Most profitable run of consecutive bets, in odds order, per market.

    With n bets in a market the run width is floor(n * fraction); markets
    with a width below 2 give no row. Runs are compared by their mean profit
    rounded to 3 places and the earliest run wins ties. Run sums are
    differences of running sums, joined on the run's end position.
    """
    if range_min is not None:
        bets = bets.filter(F.col("odds") >= range_min)
    if range_max is not None:
        bets = bets.filter(F.col("odds") <= range_max)
    positioned = checkpointed(_positions(bets))
    widths = positioned.groupBy("market").agg(F.count(F.lit(1)).alias("bets")).withColumn(
        "width", F.floor(F.col("bets") * F.lit(fraction)).cast("int")
    ).filter(F.col("width") >= 2)
    starts = positioned.join(F.broadcast(widths), "market").select(
        "market", "bets", "width",
        F.col("pos").alias("start_pos"),
        (F.col("pos") + F.col("width") - 1).alias("end_pos"),
        F.col("odds").alias("start_odds"),
        (F.col("cum") - F.col("cents")).alias("cum_before"),
    )
    ends = positioned.select("market", F.col("pos").alias("end_pos"),
                             F.col("odds").alias("end_odds"), F.col("cum").alias("cum_end"))
    runs = starts.join(ends, ["market", "end_pos"]).withColumn(
        "mean_profit", _rounded_mean_3(F.col("cum_end") - F.col("cum_before"), F.col("width")))
    best = runs.groupBy("market").agg(
        F.max(F.struct("mean_profit", (-F.col("start_pos")).alias("neg_start"),
                       "bets", "width", "start_odds", "end_odds")).alias("b"))
    return best.select(
        "market",
        F.col("b.bets").cast("long").alias("bets"),
        F.col("b.width").cast("int").alias("width"),
        F.col("b.start_odds").alias("start_odds"),
        F.col("b.end_odds").alias("end_odds"),
        F.col("b.mean_profit").alias("mean_profit"),
    )


def best_odds_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_odds_band(settle_result_bets_job(spark, tables_dir))


# Reference SQL (DuckDB): a plain sliding frame per market, fraction 0.2.
BEST_ODDS_BAND_SQL = f"""
WITH bets AS ({SETTLE_RESULT_BETS_SQL}),
p AS (SELECT market, odds, match_id, CAST(round(profit * 100) AS BIGINT) AS cents,
             row_number() OVER (PARTITION BY market ORDER BY odds, match_id) AS pos,
             count(*) OVER (PARTITION BY market) AS n
      FROM bets),
w AS (SELECT *, CAST(floor(n * 0.2) AS BIGINT) AS width FROM p),
runs AS (
  SELECT a.market, a.n AS bets, a.width, a.pos AS start_pos, a.odds AS start_odds,
         b.odds AS end_odds,
         (SELECT sum(c.cents) FROM w c WHERE c.market = a.market AND c.pos BETWEEN a.pos AND b.pos) AS total
  FROM w a JOIN w b ON a.market = b.market AND b.pos = a.pos + a.width - 1
  WHERE a.width >= 2),
scored AS (SELECT *, sign(total) * floor((abs(total) * 20 + width) / (width * 2)) / 1000.0 AS mean_profit
           FROM runs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY market ORDER BY mean_profit DESC, start_pos) AS rk
           FROM scored)
SELECT market, CAST(bets AS BIGINT) AS bets, CAST(width AS INTEGER) AS width, start_odds, end_odds,
       mean_profit
FROM ranked WHERE rk = 1
"""


# ------------------------------------------------------- league profit in band


def league_band_profit(bets: DataFrame, bands: DataFrame) -> DataFrame:
    """Per league and market: bets, mean profit, odds range inside the band.

    `bands` has at most one row per market (six rows), a proven bound, so it
    is broadcast. Leagues with fewer than two bets in the band are left out.
    """
    in_band = bets.filter(F.col("league").isNotNull()).join(
        F.broadcast(bands.select("market", "start_odds", "end_odds")), "market"
    ).filter(F.col("odds").between(F.col("start_odds"), F.col("end_odds")))
    cents = F.round(F.col("profit") * 100).cast("long")
    agg = in_band.groupBy("league", "market").agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum(cents).alias("_cents"),
        F.min("odds").alias("min_odds"),
        F.max("odds").alias("max_odds"),
    ).filter(F.col("bets") >= 2)
    return agg.select(
        "league", "market", "bets",
        _rounded_mean_3(F.col("_cents"), F.col("bets")).alias("mean_profit"),
        "min_odds", "max_odds",
    )


def league_band_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bets = settle_result_bets_job(spark, tables_dir)
    return league_band_profit(bets, best_odds_band(bets))


# Reference SQL (DuckDB)
LEAGUE_BAND_PROFIT_SQL = f"""
WITH bets AS ({SETTLE_RESULT_BETS_SQL}),
bands AS ({BEST_ODDS_BAND_SQL}),
inb AS (SELECT b.* FROM bets b JOIN bands d ON b.market = d.market
        WHERE b.odds BETWEEN d.start_odds AND d.end_odds AND b.league IS NOT NULL),
agg AS (SELECT league, market, count(*) AS bets, sum(CAST(round(profit * 100) AS BIGINT)) AS total,
               min(odds) AS min_odds, max(odds) AS max_odds
        FROM inb GROUP BY league, market HAVING count(*) >= 2)
SELECT league, market, CAST(bets AS BIGINT) AS bets,
       sign(total) * floor((abs(total) * 20 + bets) / (bets * 2)) / 1000.0 AS mean_profit,
       min_odds, max_odds
FROM agg
"""


def worst_leagues(league_profit: DataFrame, k: int = 3) -> DataFrame:
    """The k lowest-profit leagues of each market (ties by league name)."""
    w = Window.partitionBy("market").orderBy("mean_profit", "league")
    return league_profit.withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= k).select("market", F.col("rank").cast("int"), "league", "mean_profit")


def worst_leagues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worst_leagues(league_band_profit_job(spark, tables_dir))


# Reference SQL (DuckDB)
WORST_LEAGUES_SQL = f"""
WITH lp AS ({LEAGUE_BAND_PROFIT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY market ORDER BY mean_profit, league) AS rank FROM lp)
SELECT market, CAST(rank AS INTEGER) AS rank, league, mean_profit FROM r WHERE rank <= 3
"""


def worst_league_votes(worst: DataFrame) -> DataFrame:
    """How many markets list each league among their worst, most first."""
    return worst.groupBy("league").agg(F.count(F.lit(1)).alias("votes")).orderBy(
        F.col("votes").desc(), F.col("league").asc())


def worst_league_votes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worst_league_votes(worst_leagues_job(spark, tables_dir))


# Reference SQL (DuckDB)
WORST_LEAGUE_VOTES_SQL = f"""
WITH w AS ({WORST_LEAGUES_SQL})
SELECT league, CAST(count(*) AS BIGINT) AS votes FROM w GROUP BY league ORDER BY votes DESC, league
"""


def exclude_leagues(bets: DataFrame, votes: DataFrame, min_votes: int = 2) -> DataFrame:
    """Drop bets of leagues voted worst in at least `min_votes` markets.

    The exclusion list is data (an anti join), never a typed-in copy; bets of
    a null league are kept.
    """
    excluded = votes.filter(F.col("votes") >= min_votes).select("league")
    return bets.join(F.broadcast(excluded), "league", "left_anti")


# ---------------------------------------------------------------- line markets

_TOTAL_RE = re.compile(r"^bet_(above|below)_(\d+(?:_5)?)(?:_1)?$")
_HANDICAP_RE = re.compile(r"^bet_handicap_?([mp]?)(\d+(?:_5)?|)_([12])$")


def decode_line(sign: str, digits: str) -> float:
    """'2_5' -> 2.5, 'm1_5' -> -1.5, 'p1' -> 1.0, '0' or '' -> 0.0."""
    if digits == "":
        return 0.0
    value = float(digits.replace("_5", ".5"))
    return -value if sign == "m" else value


def line_market_columns(columns: list[str]) -> list[tuple[str, str, str, float]]:
    """(column, market, side, line) for every line-market column name.

    Names are decoded once here, not per row.
    """
    found = []
    for c in columns:
        m = _TOTAL_RE.match(c)
        if m:
            side = "over" if m.group(1) == "above" else "under"
            found.append((c, "total", side, decode_line("", m.group(2))))
            continue
        m = _HANDICAP_RE.match(c)
        if m:
            found.append((c, "handicap", m.group(3), decode_line(m.group(1), m.group(2))))
    return found


def _market_structs(columns: list[str]) -> F.Column:
    return F.array(*[
        F.struct(F.lit(market).alias("market"), F.lit(side).alias("side"),
                 F.lit(line).alias("line"), F.col(c).alias("odds"))
        for c, market, side, line in line_market_columns(columns)
    ])


def unpivot_markets(matches_df: DataFrame) -> DataFrame:
    """Long rows (match_id, market, side, line, odds) for offered line prices."""
    return matches_df.select("match_id", F.inline(_market_structs(matches_df.columns))).filter(
        F.col("odds") > 0)


def unpivot_markets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_markets(matches(spark, tables_dir))


def _line_union_sql() -> str:
    from pitchlake.sources.tables import MATCH_ROWS_SCHEMA
    parts = [
        f"SELECT match_id, '{market}' AS market, '{side}' AS side, CAST({line} AS DOUBLE) AS line, "
        f"{c} AS odds FROM m"
        for c, market, side, line in line_market_columns([f.name for f in MATCH_ROWS_SCHEMA.fields])
    ]
    return "\n  UNION ALL ".join(parts)


# Reference SQL (DuckDB)
UNPIVOT_MARKETS_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT * FROM ({_line_union_sql()}) u WHERE odds > 0
"""


def settle_line_bets(matches_df: DataFrame, market: str, mirror_away_line: bool = False) -> DataFrame:
    """Settle the 'total' or 'handicap' prices of every match with both goals.

    Over wins if the total exceeds the line, under if it is below; a total on
    the line loses both. A handicap side wins if its goals plus the line
    exceed the opponent's; the stored line is added with the same sign to
    either side, or with the opposite sign to the away side if
    `mirror_away_line`. Nothing is refunded.
    """
    long = matches_df.select(
        "match_id", "season", "goals_1", "goals_2", F.inline(_market_structs(matches_df.columns))
    ).filter((F.col("market") == market) & (F.col("odds") > 0)
             & F.col("goals_1").isNotNull() & F.col("goals_2").isNotNull())
    g1, g2, line, side = F.col("goals_1"), F.col("goals_2"), F.col("line"), F.col("side")
    total = g1 + g2
    if market == "total":
        won = F.when(side == "over", total > line).otherwise(total < line)
    else:
        won = F.when(side == "1", g1 + line > g2).otherwise(g2 + (-line if mirror_away_line else line) > g1)
    return long.withColumn("won", won).withColumn("profit", _profit(F.col("won"), F.col("odds")))


def _settled_columns(df: DataFrame) -> DataFrame:
    return df.select("match_id", "side", "line", "odds", "won", "profit")


def settle_total_bets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _settled_columns(settle_line_bets(matches(spark, tables_dir), "total"))


def settle_handicap_bets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _settled_columns(settle_line_bets(matches(spark, tables_dir), "handicap"))


_LINE_SETTLE_SQL = """
WITH m AS ({matches}),
u AS ({union}),
g AS (SELECT u.*, m.goals_1, m.goals_2, m.season FROM u JOIN m USING (match_id)
      WHERE u.odds > 0 AND u.market = '{market}' AND m.goals_1 IS NOT NULL AND m.goals_2 IS NOT NULL),
s AS (SELECT *, {won} AS won FROM g)
SELECT match_id, side, line, odds, won, CASE WHEN won THEN round(odds - 1, 2) ELSE -1.0 END AS profit
FROM s
"""

# Reference SQL (DuckDB)
SETTLE_TOTAL_BETS_SQL = _LINE_SETTLE_SQL.format(
    matches=MATCHES_SQL, union=_line_union_sql(), market="total",
    won="CASE WHEN side = 'over' THEN goals_1 + goals_2 > line ELSE goals_1 + goals_2 < line END")

# Reference SQL (DuckDB)
SETTLE_HANDICAP_BETS_SQL = _LINE_SETTLE_SQL.format(
    matches=MATCHES_SQL, union=_line_union_sql(), market="handicap",
    won="CASE WHEN side = '1' THEN goals_1 + line > goals_2 ELSE goals_2 + line > goals_1 END")


def line_profit(matches_df: DataFrame) -> DataFrame:
    """Per season, market, side and line: bets, wins, losses, mean profit."""
    settled = settle_line_bets(matches_df, "total").unionByName(
        settle_line_bets(matches_df, "handicap"))
    return settled.groupBy("season", "market", "side", "line").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.col("profit") > 0).alias("wins"),
        F.count_if(F.col("profit") == -1).alias("losses"),
        F.avg("profit").alias("mean_profit"),
    ).orderBy("season", "market", "side", "line")


def line_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_profit(matches(spark, tables_dir))


def _line_profit_sql() -> str:
    parts = []
    for market, won in [
        ("total", "CASE WHEN side = 'over' THEN goals_1 + goals_2 > line ELSE goals_1 + goals_2 < line END"),
        ("handicap", "CASE WHEN side = '1' THEN goals_1 + line > goals_2 ELSE goals_2 + line > goals_1 END"),
    ]:
        parts.append(
            f"SELECT season, market, side, line, CASE WHEN {won} THEN round(odds - 1, 2) ELSE -1.0 END AS profit "
            f"FROM g WHERE market = '{market}'")
    return f"""
WITH m AS ({MATCHES_SQL}),
u AS ({_line_union_sql()}),
g AS (SELECT u.*, m.goals_1, m.goals_2, m.season FROM u JOIN m USING (match_id)
      WHERE u.odds > 0 AND m.goals_1 IS NOT NULL AND m.goals_2 IS NOT NULL),
s AS ({' UNION ALL '.join(parts)})
SELECT season, market, side, line, CAST(count(*) AS BIGINT) AS bets,
       CAST(count(*) FILTER (WHERE profit > 0) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE profit = -1) AS BIGINT) AS losses, avg(profit) AS mean_profit
FROM s GROUP BY season, market, side, line ORDER BY season, market, side, line
"""


# Reference SQL (DuckDB)
LINE_PROFIT_SQL = _line_profit_sql()

