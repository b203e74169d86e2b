"""Extraction of match data from fetched pages.

`match_pages` holds one row per fetch of one tab of a match. Every extractor
is map-only over the pages (regular expressions on the HTML inside Spark);
only the small extracted rows are shuffled. Where a job needs the current
page of each match and tab, the latest fetch id is chosen from the small
(match_id, tab, fetched_at, fetch_id) columns and joined to the extracted
rows by fetch_id, so the HTML itself never crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions import html as H
from pitchlake.functions.core import parse_kickoff
from pitchlake.sources import tables

BOOKMAKER = "Typerix"

# Polish statistic labels of the stats tab and the column names they fill.
STAT_LABELS = {
    "Oczekiwane bramki (xG)": "expected_goals",
    "Posiadanie piłki": "possession",
    "Sytuacje bramkowe": "goal_chances",
    "Strzały na bramkę": "shots_on_target",
    "Strzały niecelne": "shots_off_target",
    "Strzały zablokowane": "blocked_shots",
    "Rzuty wolne": "free_kicks",
    "Rzuty rożne": "corner_kicks",
    "Spalone": "offsides",
    "Wrzuty z autu": "throw_ins",
    "Interwencje bramkarzy": "goalkeeper_saves",
    "Faule": "fouls",
    "Żółte kartki": "yellow_cards",
    "Czerwone kartki": "red_cards",
    "Ataki": "attacks",
    "Niebezpieczne ataki": "dangerous_attacks",
}


def last_per_key(arr: Column, key: str) -> Column:
    """Elements of `arr` whose `key` does not occur again later in the array:
    the last element per key, in page order (a page holds a few dozen rows)."""
    def last(every: Column) -> Column:
        return H.once(F.reverse(every[key]), lambda keys: F.filter(
            every, lambda x, i: F.array_position(keys, x[key]) == F.size(keys) - i))

    return H.once(arr, last)


def latest_fetches(pages: DataFrame, tab: str | None = None) -> DataFrame:
    """(match_id, tab, fetch_id) of the current fetch of every match tab:
    the largest fetched_at, ties to the larger fetch_id."""
    small = pages.select("match_id", "tab", "fetched_at", "fetch_id")
    if tab is not None:
        small = small.filter(F.col("tab") == tab)
    return small.groupBy("match_id", "tab").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("_l")).select(
        "match_id", "tab", F.col("_l.fetch_id").alias("fetch_id"))


def _current(extracted: DataFrame, pages: DataFrame, tab: str) -> DataFrame:
    """Keep extracted rows that come from the current fetch of their match."""
    return extracted.join(latest_fetches(pages, tab).select("fetch_id"), "fetch_id", "left_semi")


# -------------------------------------------------------------------- header


def header_fields(h: Column) -> Column:
    """The header's fields as a struct (null when a part is missing). The page is searched once for each part."""
    score = F.regexp_extract(h, H.SCORE, 0)
    parts = F.struct(F.trim(H.first_text(h, H.KICKOFF)).alias("kickoff"),
                     H.strip_tags(H.first_text(h, H.COMPETITION)).alias("competition"),
                     F.trim(H.first_text(h, H.HOME_NAME)).alias("team_1"), F.trim(H.first_text(h, H.AWAY_NAME)).alias("team_2"),
                     score.alias("score"))

    def fields(found: Column) -> Column:
        competition = found["competition"]
        after = F.substring_index(competition, ":", -1)
        round_text = F.substring_index(after, "-", -1)
        tokens = F.filter(F.split(F.trim(round_text), r"\s+"), lambda t: t.rlike("^[0-9]+$"))
        return F.struct(
            parse_kickoff(found["kickoff"]).alias("kickoff"), competition.alias("competition"),
            F.trim(F.substring_index(competition, ":", 1)).alias("country"),
            F.trim(F.substring_index(after, "-", 1)).alias("league"), F.get(tokens, 0).try_cast("int").alias("turn"),
            found["team_1"].alias("team_1"), found["team_2"].alias("team_2"),
            *[F.trim(F.regexp_extract(found["score"], H.SCORE, n)).try_cast("int").alias(f"goals_{n}") for n in (1, 2)])

    return H.once(parts, fields)


def header_parts(pages: DataFrame) -> DataFrame:
    """Per fetch: the raw header fields."""
    return pages.select("fetch_id", "match_id", "tab", "url", header_fields(F.col("html")).alias("header")).select(
        "fetch_id", "match_id", "tab", "url", "header.*")


HEADER_COLUMNS = ["fetch_id", "match_id", "kickoff", "country", "league", "turn",
                  "team_1", "team_2", "goals_1", "goals_2"]


# A header without one of these counts as failed.
NEEDED_IN_HEADER = ("kickoff", "competition", "team_1", "team_2", "goals_1", "goals_2", "turn")


def _header_complete() -> Column:
    c = F.lit(True)
    for name in NEEDED_IN_HEADER:
        c = c & F.col(name).isNotNull()
    return c


def extract_header(pages: DataFrame) -> DataFrame:
    """Kick-off, country, league, round, teams and score of every fetch that
    has all of them. The league is the text after the last ':' up to the
    first '-' (a hyphenated name is cut short, as stored); the round is the
    first all-digit token after the last '-'."""
    return header_parts(pages).filter(_header_complete()).select(*HEADER_COLUMNS)


def header_errors(pages: DataFrame) -> DataFrame:
    """Fetches whose header is incomplete or has no round: stage, id, url."""
    parts = header_parts(pages).filter(~_header_complete())
    reason = (F.when(F.col("competition").isNull() | F.col("team_1").isNull() | F.col("team_2").isNull()
                     | F.col("kickoff").isNull() | F.col("goals_1").isNull() | F.col("goals_2").isNull(),
                     F.lit("header incomplete")).otherwise(F.lit("no round number")))
    return parts.select(F.lit("header").alias("stage"), "match_id", "url", "fetch_id", reason.alias("detail"))


def extract_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_header(tables.match_pages(spark, tables_dir))


# --------------------------------------------------------------------- stats


def stat_values(html: Column) -> Column:
    """Every named statistic of a stats page (stat, home, away); a repeated label keeps its last row."""
    mapping = F.create_map(*[F.lit(x) for kv in STAT_LABELS.items() for x in kv])

    def parse(row: Column) -> Column:
        return H.once(F.regexp_extract_all(row, F.lit(H.STAT_VALUE), 1), lambda values: F.struct(
            F.try_element_at(mapping, H.strip_tags(F.regexp_extract(row, H.STAT_LABEL, 2))).alias("stat"),
            F.trim(F.get(values, 0)).alias("home"),
            F.trim(F.when(F.size(values) == 2, F.get(values, 1)).otherwise(F.get(values, 2))).alias("away"),
            F.size(values).isin(2, 3).alias("ok")))

    parsed = F.transform(H.split_after(html, H.STAT_ROW), parse)
    return last_per_key(F.filter(parsed, lambda x: x["ok"] & x["stat"].isNotNull()), "stat")


def stat_rows(pages: DataFrame) -> DataFrame:
    """The statistics of every stats page, one row per statistic."""
    return pages.filter(F.col("tab") == "stats").select(
        "fetch_id", "match_id", F.inline(stat_values(F.col("html")))).select(
        "fetch_id", "match_id", "stat", "home", "away")


def extract_stats(pages: DataFrame) -> DataFrame:
    """Home and away text values per named statistic from each match's
    current stats page; a repeated label keeps its last row. Map-only apart
    from choosing the current fetch."""
    return _current(stat_rows(pages), pages, "stats").select("match_id", "stat", "home", "away")


def extract_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_stats(tables.match_pages(spark, tables_dir))


# ------------------------------------------------------------------- lineups

_DIGIT_FORMATION = r"^\d+(\s*-\s*\d+)+$"


def formation_pair(html: Column) -> Column:
    """Home and away formation of a lineups page, or null without both."""
    spans = F.transform(F.regexp_extract_all(html, F.lit(H.FORMATION_SPAN), 1), lambda s: F.trim(s))

    def pair(spans: Column) -> Column:
        second_is_formation = F.get(spans, 1).rlike(_DIGIT_FORMATION)
        return F.array(F.get(spans, 0), F.when(second_is_formation, F.get(spans, 1)).otherwise(F.get(spans, 2)))

    return H.once(H.once(spans, pair), lambda found: F.when(found[0].isNotNull() & found[1].isNotNull(), found))


def formations_of(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("tab") == "lineups").select(
        "fetch_id", "match_id", formation_pair(F.col("html")).alias("pair")).filter(F.col("pair").isNotNull()).select(
        "fetch_id", "match_id", F.col("pair")[0].alias("formation_1"), F.col("pair")[1].alias("formation_2"))


def extract_formations(pages: DataFrame) -> DataFrame:
    """Home and away formation from each match's current lineups page.

    The oldest layout lists both formations first; later ones put a label
    between them, so the second span is used only if it is a formation.
    """
    return _current(formations_of(pages), pages, "lineups").select("match_id", "formation_1", "formation_2")


def extract_formations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_formations(tables.match_pages(spark, tables_dir))


def line_ratings(html: Column) -> Column:
    """Ratings per side and pitch line of a lineups page: (side, line, ratings)."""
    def lines(side: int, of_side: Column) -> Column:
        # A page holds one section per side; should one repeat, the first counts.
        parts = H.split_after(F.get(of_side, 0), H.LINE)
        return F.transform(parts, lambda part, i: F.struct(
            F.lit(side).alias("side"), i.alias("line"),
            F.array_join(F.transform(F.regexp_extract_all(part, F.lit(H.RATING), 1), lambda s: F.trim(s)), "-")
            .alias("ratings")))

    def both(formations: Column) -> Column:
        home = lines(1, F.filter(formations, lambda s: ~s.rlike(H.AWAY_SECTION)))
        away = lines(2, F.filter(formations, lambda s: s.rlike(H.AWAY_SECTION)))
        none = F.array().cast("array<struct<side:int,line:int,ratings:string>>")
        return F.concat(F.coalesce(home, none), F.coalesce(away, none))

    return H.once(H.split_after(html, H.SECTION_START), both)


def line_ratings_of(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("tab") == "lineups").select(
        "fetch_id", "match_id", F.inline(line_ratings(F.col("html"))))


def extract_line_ratings(pages: DataFrame) -> DataFrame:
    """Players' ratings per side and pitch line, hyphen-joined as stored."""
    return _current(line_ratings_of(pages), pages, "lineups").select("match_id", "side", "line", "ratings")


def extract_line_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_line_ratings(tables.match_pages(spark, tables_dir))


# ---------------------------------------------------------------------- odds


def bookmaker_rows(html: Column, bookmaker: str = BOOKMAKER) -> Column:
    """The page's table rows whose bookmaker title contains `bookmaker`, in order."""
    rows = H.split_after(html, H.ODDS_ROW)
    return F.filter(rows, lambda r: F.regexp_extract(r, H.BOOKMAKER, 1).contains(bookmaker) & r.rlike(H.BOOKMAKER))


def _number(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def one_x_two_cells(html: Column, bookmaker: str = BOOKMAKER) -> Column:
    """Cell texts of the last qualifying 1X2 row (at least three odds links), or null."""
    cells = F.transform(bookmaker_rows(html, bookmaker),
                        lambda r: F.regexp_extract_all(r, F.lit(H.ANY_ODD_LINK), 1))
    return F.try_element_at(F.filter(cells, lambda c: F.size(c) >= 3), F.lit(-1))


def one_x_two_of(pages: DataFrame, bookmaker: str = BOOKMAKER) -> DataFrame:
    c = one_x_two_cells(F.col("html"), bookmaker)
    return pages.filter(F.col("tab") == "1x2").select("fetch_id", "match_id", c.alias("c")).filter(
        F.col("c").isNotNull()).select(
        "fetch_id", "match_id", _number(F.col("c")[0]).alias("bet_1"),
        _number(F.col("c")[1]).alias("bet_x"), _number(F.col("c")[2]).alias("bet_2"))


def extract_1x2_odds(pages: DataFrame, bookmaker: str = BOOKMAKER) -> DataFrame:
    """Home, draw and away price of the chosen bookmaker (last qualifying row:
    title contains the name and at least three odds links)."""
    return _current(one_x_two_of(pages, bookmaker), pages, "1x2").select("match_id", "bet_1", "bet_x", "bet_2")


def extract_1x2_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_1x2_odds(tables.match_pages(spark, tables_dir))


def double_chance_prices(html: Column, bookmaker: str = BOOKMAKER) -> Column:
    """1X, 12 and X2 of the bookmaker's last row, or null without one."""
    row = F.try_element_at(bookmaker_rows(html, bookmaker), F.lit(-1))

    def price(cell: Column) -> Column:
        text = F.regexp_extract(cell, ">([^<]*)<", 1)
        return F.when(cell.startswith("<a"), _number(text)).otherwise(F.lit(0.0))

    return F.transform(F.slice(F.concat(F.regexp_extract_all(row, F.lit(H.ODD_CELL), 0),
                                        F.array_repeat(F.lit(""), 3)), 1, 3), price)


def double_chance_of(pages: DataFrame, bookmaker: str = BOOKMAKER) -> DataFrame:
    c = double_chance_prices(F.col("html"), bookmaker)
    return pages.filter(F.col("tab") == "double_chance").select("fetch_id", "match_id", c.alias("c")).filter(
        F.col("c").isNotNull()).select("fetch_id", "match_id", *[
            F.col("c")[i].alias(name) for i, name in enumerate(("bet_1x", "bet_12", "bet_x2"))])


def extract_double_chance_odds(pages: DataFrame, bookmaker: str = BOOKMAKER) -> DataFrame:
    """1X, 12 and X2 of the chosen bookmaker; a missing or non-link cell is 0."""
    return _current(double_chance_of(pages, bookmaker), pages, "double_chance").select(
        "match_id", "bet_1x", "bet_12", "bet_x2")


def extract_double_chance_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_double_chance_odds(tables.match_pages(spark, tables_dir))


def line_odds(html: Column, bookmaker: str = BOOKMAKER) -> Column:
    """Per line of an odds page the first two prices (line, p1, p2; -1 when absent); the last row of a repeated line
    wins."""

    def parse(r: Column) -> Column:
        line = F.trim(F.coalesce(H.first_text(r, H.LINE_VALUE_NEW), H.first_text(r, H.LINE_VALUE_OLD)))
        prices = F.regexp_extract_all(r, F.lit(H.ODD_LINK), 1)
        return F.struct(line.alias("line"),
                        F.coalesce(_number(F.get(prices, 0)), F.lit(-1.0)).alias("p1"),
                        F.coalesce(_number(F.get(prices, 1)), F.lit(-1.0)).alias("p2"))

    parsed = F.filter(F.transform(bookmaker_rows(html, bookmaker), parse), lambda x: x["line"].isNotNull())
    return last_per_key(parsed, "line")


def line_odds_of(pages: DataFrame, tab: str, bookmaker: str = BOOKMAKER) -> DataFrame:
    return pages.filter(F.col("tab") == tab).select(
        "fetch_id", "match_id", F.inline(line_odds(F.col("html"), bookmaker))).select(
        "fetch_id", "match_id", "line", "p1", "p2")


def extract_total_odds(pages: DataFrame, bookmaker: str = BOOKMAKER) -> DataFrame:
    """Over and under price per goal line (line kept as text)."""
    return _current(line_odds_of(pages, "totals", bookmaker), pages, "totals").select(
        "match_id", "line", F.col("p1").alias("over"), F.col("p2").alias("under"))


def extract_total_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_total_odds(tables.match_pages(spark, tables_dir))


def extract_handicap_odds(pages: DataFrame, bookmaker: str = BOOKMAKER) -> DataFrame:
    """Home and away price per handicap line, the line as written."""
    return _current(line_odds_of(pages, "handicap", bookmaker), pages, "handicap").select(
        "match_id", "line", F.col("p1").alias("odds_1"), F.col("p2").alias("odds_2"))


def extract_handicap_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_handicap_odds(tables.match_pages(spark, tables_dir))


def competition_texts(pages: DataFrame) -> DataFrame:
    """Per fetch with a non-empty competition element: its text content."""
    text = H.strip_tags(H.first_text(F.col("html"), H.COMPETITION))
    return pages.select("fetch_id", "match_id", "fetched_at", text.alias("competition")).filter(
        F.col("competition").isNotNull() & (F.col("competition") != ""))
