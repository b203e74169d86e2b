"""Small hand-worked cases for the trickier rules, built as rows in the test.

Teams, leagues and ids below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.operators import betting, cleaning, evaluate, features, impute
from pitchlake.operators.matches import accepted_matches, one_row_per_match
from pitchlake.sources.tables import MATCH_ROWS_SCHEMA, MODEL_PREDICTIONS_SCHEMA


def match_frame(spark, rows):
    full = []
    for r in rows:
        row = {f.name: None for f in MATCH_ROWS_SCHEMA.fields}
        row.update(r)
        full.append(row)
    return spark.createDataFrame(full, MATCH_ROWS_SCHEMA)


def test_model_columns_are_chosen_and_renamed(spark):
    df = match_frame(spark, [dict(match_id="m1", goals_1=2, fouls_2=7.0, team_1_formation="4-4-2", bet_1=1.5, free_kicks_1=9.0)])
    chosen = cleaning.select_model_columns(df.withColumn("label", F.lit("team_1")))
    stats = ["goals", "possession", "goal_chances", "shots_on_target", "shots_off_target", "offsides", "goalkeeper_saves",
             "fouls", "red_cards", "attacks", "dangerous_attacks", "formation"]
    assert set(chosen.columns) == {
        "match_id", "season", "date", "league", "turn", "team_1", "team_2", "winner", "bet_1", "bet_x", "bet_2", "bet_1x",
        "bet_12", "bet_x2", *[f"{stat}_team_{side}" for stat in stats for side in (1, 2)]}
    row = chosen.first()
    assert (row.goals_team_1, row.fouls_team_2, row.formation_team_1, row.bet_1) == (2, 7.0, "4-4-2", 1.5)


def test_lineup_slots(spark):
    df = match_frame(spark, [
        dict(match_id="m1", team_1_formation="4 - 4 - 2", team_2_formation="4-4-2", team_1_line_0="6.5",
             team_1_line_1="6.1-6.2-6.3", team_1_line_2="7.0-7.1-7.2-7.3"),
        dict(match_id="m2", team_1_formation="4-x-2", team_2_formation="4-4-2", team_1_line_0="6.0"),
        dict(match_id="m3", team_1_formation="4-4-2", team_2_formation="4-4-2", team_1_line_0="bad",
             team_1_line_1="", team_2_line_0="7.0", team_2_line_1="1-2-3-4-5-6-7-8-9-10-11"),
    ])
    got = {(r.match_id, r.side): r.ratings for r in cleaning.expand_lineups(df).collect()}
    assert got[("m1", 1)] == [6.5, 6.1, 0.0, 6.2, 6.3, 7.0, 7.1, 7.2, 7.3, 0.0, 0.0]
    assert got[("m1", 2)] is None
    assert got[("m2", 1)] is None and got[("m2", 2)] is None
    assert got[("m3", 1)] == [0.0] * 11
    assert got[("m3", 2)] == [7.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0]
    audit = {(r.match_id, r.side): r.n for r in cleaning.lineup_audit(df).collect()}
    assert audit == {("m3", 2): 18}


def test_possession_pairs(spark):
    df = match_frame(spark, [
        dict(match_id="a", possession_1=None, possession_2=None),
        dict(match_id="b", possession_1="60%", possession_2=None),
        dict(match_id="c", possession_1="0%", possession_2="0%"),
        dict(match_id="d", possession_1="21%", possession_2="19 %"),
    ])
    out = cleaning.normalize_possession(cleaning.possession_values(df))
    got = {r.match_id: (r.possession_1, r.possession_2) for r in out.collect()}
    assert got == {"a": (50.0, 50.0), "b": (60.0, 40.0), "c": (50.0, 50.0), "d": (52.0, 48.0)}


def test_odds_recovery(spark):
    df = match_frame(spark, [
        dict(match_id="a", bet_1=2.0, bet_x=4.0, bet_2=4.0),
        dict(match_id="b", bet_1x=1.25, bet_12=1.25, bet_x2=2.5),
        dict(match_id="c", bet_1x=2.0, bet_12=2.0, bet_x2=1.0, bet_1=-1.0),
    ])
    clean = cleaning.null_invalid_odds(df)
    dc = {r.match_id: (r.bet_1x, r.bet_12, r.bet_x2) for r in impute.derive_double_chance_odds(clean).collect()}
    assert dc["a"] == (1.33, 1.33, 2.0)
    single = {r.match_id: (r.bet_1, r.bet_x, r.bet_2)
              for r in impute.derive_single_odds(impute.derive_double_chance_odds(clean)).collect()}
    assert single["b"] == (1.67, 5.0, 5.0)
    assert single["c"] == (None, 2.0, 2.0)


def test_team_mode_prefers_smallest_on_ties(spark):
    df = match_frame(spark, [
        dict(match_id="a", season="s", team_1="T", team_1_formation="4-4-2"),
        dict(match_id="b", season="s", team_1="T", team_1_formation="4-3-3"),
        dict(match_id="c", season="s", team_1="T", team_1_formation=None),
        dict(match_id="d", season="s", team_1=None, team_1_formation=" "),
    ])
    got = {r.match_id: r.team_1_formation for r in impute.impute_team_mode(df).collect()}
    assert got == {"a": "4-4-2", "b": "4-3-3", "c": "4-3-3", "d": None}


def _bets(spark, rows):
    return spark.createDataFrame(
        [(f"m{i}", "s", "L", "1", o, w, round(o - 1, 2) if w else -1.0) for i, (o, w) in enumerate(rows)],
        "match_id string, season string, league string, market string, odds double, won boolean, profit double")


def test_best_band_example(spark):
    bets = _bets(spark, [(1.5, True), (1.8, False), (2.0, True), (2.5, True), (3.0, False)])
    band = betting.best_odds_band(bets, fraction=0.4).collect()[0]
    assert (band.width, band.start_odds, band.end_odds, band.mean_profit) == (2, 2.0, 2.5, 1.25)


def test_best_band_matches_brute_force_on_ties(spark):
    rows = [(1.0 + (i % 7) / 10, i % 3 == 0) for i in range(60)]
    bets = _bets(spark, rows)
    band = betting.best_odds_band(bets, fraction=0.2).collect()[0]
    ordered = sorted(((o, f"m{i}", (round(o - 1, 2) if w else -1.0)) for i, (o, w) in enumerate(rows)))
    w = int(len(rows) * 0.2)
    best = None
    for s in range(len(ordered) - w + 1):
        cents = sum(round(p * 100) for _, _, p in ordered[s:s + w])
        q = (abs(cents) * 20 + w) // (2 * w) * (1 if cents >= 0 else -1) / 1000
        if best is None or q > best[0]:
            best = (q, ordered[s][0], ordered[s + w - 1][0])
    assert (band.mean_profit, band.start_odds, band.end_odds) == best


def test_bins_are_closed_on_the_right(spark):
    bets = _bets(spark, [(1.0, True), (1.5, True), (1.51, False), (2.01, True)])
    got = {r.bin: (r.wins, r.losses) for r in betting.odds_bin_profit(bets, "1", 1.0, 2.0, 0.5).collect()}
    assert got == {0: (2, 0), 1: (0, 1)}


def test_line_settlement(spark):
    df = match_frame(spark, [dict(match_id="m", season="s", goals_1=2, goals_2=1, bet_above_2_5=1.9,
                                  bet_above_3=2.0, bet_below_3=1.8, bet_handicap_m1_1=2.1,
                                  bet_handicap_p1_5_2=1.5)])
    totals = {(r.side, r.line): r.won for r in betting.settle_line_bets(df, "total").collect()}
    assert totals == {("over", 2.5): True, ("over", 3.0): False, ("under", 3.0): False}
    hcap = {(r.side, r.line): r.won for r in betting.settle_line_bets(df, "handicap").collect()}
    assert hcap == {("1", -1.0): False, ("2", 1.5): True}


def test_five_match_standings(spark):
    def kick(day):
        return f"0{day}.08.2020 12:00"

    df = match_frame(spark, [
        dict(match_id="m1", season="s", league="L", date=kick(1), turn=1, team_1="A", team_2="B", goals_1=2, goals_2=0),
        dict(match_id="m2", season="s", league="L", date=kick(2), turn=1, team_1="C", team_2="D", goals_1=1, goals_2=1),
        dict(match_id="m3", season="s", league="L", date=kick(3), turn=2, team_1="A", team_2="C", goals_1=0, goals_2=1),
        dict(match_id="m4", season="s", league="L", date=kick(4), turn=3, team_1="B", team_2="C", goals_1=3, goals_2=0),
        dict(match_id="m5", season="s", league="L", date=kick(5), turn=2, team_1="B", team_2="D", goals_1=0, goals_2=0),
    ])
    got = {r.match_id: (r.rank_1, r.rank_2) for r in features.league_standings(accepted_matches(df)).collect()}
    assert got == {"m1": (1, 4), "m2": (2, 2), "m3": (2, 1), "m4": (2, 1), "m5": (1, 4)}


def test_previous_match_is_strictly_earlier(spark):
    df = match_frame(spark, [
        dict(match_id="a", season="s", league="L", date="01.08.2020 12:00", team_1="A", team_2="B"),
        dict(match_id="b", season="s", league="L", date="01.08.2020 12:00", team_1="A", team_2="C"),
        dict(match_id="c", season="t", league="M", date="02.08.2020 12:00", team_1="D", team_2="A"),
    ])
    view = features.team_match_view(accepted_matches(df))
    got = {(r.match_id, r.side): (r.prev_match_id, r.prev_side) for r in
           features.previous_match_features(view).collect()}
    assert got[("a", 1)] == (None, None) and got[("b", 1)] == (None, None)
    assert got[("c", 2)] == ("b", 1)


def test_best_row_per_trimmed_id(spark):
    df = match_frame(spark, [
        dict(match_id=" x1", season="s", league="L", goals_1=1),
        dict(match_id="x1 ", season="s", league="L", goals_1=1, goals_2=2),
        dict(match_id="x1", season="s", league="A", goals_1=1, goals_2=2),
    ])
    rows = one_row_per_match(df).collect()
    assert len(rows) == 1 and rows[0].match_id == "x1" and rows[0].league == "L"


def test_margin_accuracy_example(spark):
    preds = spark.createDataFrame(
        [("a", "m", 2, 0, 1.8, 0.9), ("b", "m", 1, 1, 1.5, 1.0), ("c", "m", 0, 1, 1.2, 1.2)],
        MODEL_PREDICTIONS_SCHEMA)
    got = {r.threshold: (r.accuracy, r.bets) for r in evaluate.margin_accuracy(preds, [0.0, 0.6, 1.0]).collect()}
    assert got[0.0] == (2 / 3, 3) and got[0.6] == (1.0, 1) and got[1.0] == (0.0, 0)
    labels = evaluate.goals_to_label(spark.createDataFrame([("a", "m", 1, 0, 1.0, 0.0)], MODEL_PREDICTIONS_SCHEMA), 1.0)
    assert labels.collect()[0].predicted_label == "team_0"


def test_scoreline_fill_stays_near_mode_and_in_range(spark):
    df = match_frame(spark, [
        dict(match_id=f"m{i}", season="s", team_1=f"T{i}", team_2=f"U{i}", goals_1=1, goals_2=0,
             team_1_formation="4-4-2", team_2_formation="4-4-2",
             team_1_line_0=None if i == 0 else "9.9", team_2_line_0="6.0")
        for i in range(4)
    ])
    rows = impute.fill_ratings_by_scoreline(impute.fill_ratings_by_result(impute.side_ratings(df)))
    filled = rows.filter((F.col("match_id") == "m0") & (F.col("side") == 1)).collect()[0]
    assert abs(filled.s0 - 9.9) <= 0.3 + 1e-9 and 0.0 <= filled.s0 <= 10.0


def test_filter_matches_keeps_null_leagues_on_exclusion(spark):
    df = match_frame(spark, [
        dict(match_id="a", league="L1", bet_1=1.5), dict(match_id="b", league="L2", bet_1=2.5),
        dict(match_id="c", league=None, bet_1=1.8), dict(match_id="d", league="L1", bet_1=3.5),
    ])
    excluded = spark.createDataFrame([("L2",)], "league string")
    out = cleaning.filter_matches(df, "bet_1", 1.5, 3.0, excluded_leagues=excluded)
    assert sorted(r.match_id for r in out.collect()) == ["a", "c"]
    assert [r.match_id for r in cleaning.filter_matches(df, league="L1", match_ids=["d"]).collect()] == ["d"]
    some = df.filter("match_id in ('a', 'd')")
    for chosen in (["a", "d", "unknown"], some.unionByName(some)):
        assert sorted(r.match_id for r in cleaning.filter_matches(df, match_ids=chosen).collect()) == ["a", "d"]
    assert cleaning.filter_matches(df, match_ids=[]).count() == 0


def test_model_columns_are_dropped_and_renamed(spark):
    names = ["match_id", "goals_1", "red_cards_2", "free_kicks_1", "team_1_formation", "team_1_line_0", "bet_1",
             "bet_above_2_5", "bet_handicap_0_1", "label", "team_1"]
    row = spark.createDataFrame([tuple(range(len(names)))], names)
    got = cleaning.select_model_columns(row).first().asDict()
    assert got == {"match_id": 0, "goals_team_1": 1, "red_cards_team_2": 2, "formation_team_1": 4, "bet_1": 6, "team_1": 10}


def test_league_table_is_the_final_one(spark):
    def kick(day):
        return f"0{day}.08.2020 12:00"

    df = match_frame(spark, [
        dict(match_id="m1", season="s", league="L", date=kick(1), turn=1, team_1="A", team_2="B", goals_1=2, goals_2=0),
        dict(match_id="m2", season="s", league="L", date=kick(2), turn=1, team_1="C", team_2="D", goals_1=1, goals_2=1),
        dict(match_id="m3", season="s", league="L", date=kick(3), turn=2, team_1="A", team_2="C", goals_1=0, goals_2=1),
    ])
    got = {r.team: (r.points, r.rank) for r in features.league_table(accepted_matches(df)).collect()}
    assert got == {"A": (3, 2), "B": (0, 4), "C": (4, 1), "D": (1, 3)}


def test_options_for_margins_lines_and_zero_prices(spark):
    preds = spark.createDataFrame([("a", "m", 1, 0, 1.0, 0.0)], MODEL_PREDICTIONS_SCHEMA)
    assert evaluate.goals_to_label(preds, 1.0, threshold_truth=True).first().true_label == "team_0"
    match = spark.createDataFrame([("m", "s", 1, 1, 2.0, 3.0)], "match_id string, season string, goals_1 int, goals_2 int, "
                                  "bet_handicap_p1_1 double, bet_handicap_p1_2 double")
    for mirror, away_wins in ((False, True), (True, False)):
        settled = betting.settle_line_bets(match, "handicap", mirror_away_line=mirror).collect()
        assert {r.side: r.won for r in settled} == {"1": True, "2": away_wins}
    prices = spark.createDataFrame([(0.0, -1.0, 2.5)], "bet_1 double, bet_x double, bet_2 double")
    assert tuple(cleaning.null_invalid_odds(prices, zero_is_missing=False).first()) == (0.0, None, 2.5)
