"""expand_lineups against a direct Python reading of the rule, on every
stored row of the odd-rows copy and a regular scale."""

import pytest

from pitchlake.functions import lineups
from pitchlake.operators import cleaning
from pitchlake.operators.matches import matches
from tests.conftest import data_dir


def missing(v):
    return v is None or v.strip() == ""


def parse_float(v):
    try:
        return float(v.strip())
    except ValueError:
        return None


def formation(v):
    if missing(v):
        return None
    try:
        return [int(x.strip()) for x in v.split("-")]
    except ValueError:
        return None


def side(row, prefix, numbers):
    keeper = row[f"{prefix}_line_0"]
    if missing(keeper):
        return None
    k = parse_float(keeper)
    scores = [k if k is not None else 0.0]
    for i, n in enumerate(numbers, start=1):
        raw = row.get(f"{prefix}_line_{i}")
        if missing(raw):
            scores += [0.0] * n
            continue
        parts = [x for x in (parse_float(p) for p in raw.split("-")) if x is not None]
        if len(parts) < n:
            parts.insert(len(parts) // 2, 0.0)
        scores += parts
    return (scores + [0.0] * 11)[:11]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_expand_lineups_brute_force(spark, scale):
    m = matches(spark, data_dir(scale))
    rows = [r.asDict() for r in m.collect()]
    want = {}
    for r in rows:
        f1, f2 = formation(r["team_1_formation"]), formation(r["team_2_formation"])
        ok = f1 is not None and f2 is not None
        want[(r["match_id"], 1)] = side(r, "team_1", f1) if ok else None
        want[(r["match_id"], 2)] = side(r, "team_2", f2) if ok else None
    got = {(r.match_id, r.side): r.ratings for r in cleaning.expand_lineups(m).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd"])
def test_rating_fill_by_result_brute_force(spark, scale):
    from pitchlake.operators import impute

    m = matches(spark, data_dir(scale))
    info = {r.match_id: r for r in m.select("match_id", "season", "team_1", "team_2", "goals_1", "goals_2").collect()}
    slots = {(r.match_id, r.side): (r.ratings or [None] * 11) for r in cleaning.expand_lineups(m).collect()}

    def key(mid, side):
        r = info[mid]
        g1, g2 = r.goals_1, r.goals_2
        winner = None if g1 is None or g2 is None else (1 if g1 > g2 else 0 if g1 == g2 else 2)
        team = r.team_1 if side == 1 else r.team_2
        return None if team is None or winner is None or r.season is None else (r.season, side, team, winner)

    sums = {}
    for (mid, side), vals in slots.items():
        k = key(mid, side)
        if k is None:
            continue
        for i, v in enumerate(vals):
            if v is not None:
                s = sums.setdefault((k, i), [0.0, 0])
                s[0] += v
                s[1] += 1
    want = {}
    for (mid, side), vals in slots.items():
        k = key(mid, side)
        filled = []
        for i, v in enumerate(vals):
            if v is None and k is not None and (k, i) in sums:
                v = sums[(k, i)][0] / sums[(k, i)][1]
            filled.append(v)
        want[(mid, side)] = filled
    got = {(r.match_id, r.side): r.ratings for r in impute.impute_rating_by_result_job(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys()
    for k, vals in want.items():
        for a, b in zip(got[k], vals):
            assert (a is None and b is None) or abs(a - b) < 1e-9, k


def test_scoreline_and_season_median_fills(spark):
    from statistics import median

    from pitchlake.operators import impute

    tables_dir = data_dir("odd")
    m = matches(spark, tables_dir)
    info = {r.match_id: r for r in m.select("match_id", "season", "goals_1", "goals_2").collect()}
    by_result = {(r.match_id, r.side): r.ratings for r in impute.impute_rating_by_result_job(spark, tables_dir).collect()}
    by_score = {(r.match_id, r.side): r.ratings for r in impute.impute_rating_by_scoreline_job(spark, tables_dir).collect()}
    by_median = {(r.match_id, r.side): r.ratings for r in impute.impute_season_median_job(spark, tables_dir).collect()}

    def group(mid, side):
        r = info[mid]
        if r.goals_1 is None or r.goals_2 is None or r.season is None:
            return None
        winner = 1 if r.goals_1 > r.goals_2 else 0 if r.goals_1 == r.goals_2 else 2
        return (r.season, side, winner, r.goals_1, r.goals_2)

    counts = {}
    for (mid, side), vals in by_result.items():
        g = group(mid, side)
        for i, v in enumerate(vals):
            if g is not None and v is not None:
                counts.setdefault((g, i), {}).setdefault(v, 0)
                counts[(g, i)][v] += 1

    def clip(v):
        return min(max(v, 0.0), 10.0)

    for k, vals in by_result.items():
        g = group(*k)
        for i, v in enumerate(vals):
            got = by_score[k][i]
            if v is not None:
                assert got == clip(v)
            elif g is not None and (g, i) in counts:
                c = counts[(g, i)]
                mode = min(x for x in c if c[x] == max(c.values()))
                assert abs(got - clip(mode)) <= 0.3 + 1e-9 and 0.0 <= got <= 10.0
            else:
                assert got is None

    values = {}
    for (mid, side), vals in by_score.items():
        for i, v in enumerate(vals):
            if v is not None:
                values.setdefault((info[mid].season, side, i), []).append(v)
    for (mid, side), vals in by_score.items():
        for i, v in enumerate(vals):
            want = v if v is not None else (median(values[(info[mid].season, side, i)])
                                            if (info[mid].season, side, i) in values else None)
            got = by_median[(mid, side)][i]
            assert (got is None and want is None) or abs(got - want) < 1e-9


def test_each_rating_line_is_parsed_once():
    """Naming a parsed line in several branches of a CASE would parse it in each of them."""
    assert lineups.eleven_slots_sql(lineups.raw_ratings_sql("team_1")).count("split(raw, '-')") == 1
