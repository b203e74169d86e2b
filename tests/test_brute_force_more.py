"""More jobs without reference SQL, against direct Python readings of their rules."""

import math

from pitchlake.operators import cleaning, profile, quality
from pitchlake.operators.matches import matches
from pitchlake.sources import tables
from tests.conftest import data_dir
from tests.test_lineups_brute_force import formation, missing, parse_float


def raw_side(row, prefix, numbers):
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
    return scores


def test_lineup_audit_and_missing_ratings(spark):
    m = matches(spark, data_dir("odd"))
    rows = [r.asDict() for r in m.collect()]
    audit, missing_slots = {}, {}
    for r in rows:
        f1, f2 = formation(r["team_1_formation"]), formation(r["team_2_formation"])
        for side, prefix, f in ((1, "team_1", f1), (2, "team_2", f2)):
            raw = raw_side(r, prefix, f) if f1 is not None and f2 is not None else None
            if raw is not None and len(raw) != 11:
                audit[(r["match_id"], side)] = len(raw)
            slots = None if raw is None else (raw + [0.0] * 11)[:11]
            for k in range(11):
                if slots is None or slots[k] is None:
                    entry = missing_slots.setdefault((side, k), [0, set()])
                    entry[0] += 1
                    if r["league"] is not None:
                        entry[1].add(r["league"])
    got_audit = {(x.match_id, x.side): x.n for x in cleaning.lineup_audit(m).collect()}
    assert got_audit == audit
    got_missing = {(x.side, x.slot): (x.missing, x.leagues) for x in quality.missing_ratings_by_league(m).collect()}
    assert got_missing == {k: (v[0], sorted(v[1])) for k, v in missing_slots.items()}


def test_approximate_profiles_within_bounds(spark):
    rows = tables.match_rows(spark, data_dir("sf0.01"))
    exact = {}
    for r in rows.collect():
        e = exact.setdefault((r.season, r.league), [set(), set(), set()])
        e[0].update(x for x in (r.team_1, r.team_2) if x is not None)
        e[1].add(r.match_id.strip(" "))
        e[2].update(x for x in (r.team_1_formation, r.team_2_formation) if x is not None)
    got = {(r.season, r.league): (r.teams, r.match_ids, r.formations)
           for r in profile.approx_distinct_profile(rows).collect()}
    assert got.keys() == exact.keys()
    for k, sets in exact.items():
        for estimate, s in zip(got[k], sets):
            n = len(s)
            assert abs(estimate - n) <= (1 if n < 20 else 0.05 * n), (k, estimate, n)


def test_approximate_quantiles_within_rank_error(spark):
    m = matches(spark, data_dir("sf0.01"))
    data = m.collect()
    for r in profile.approx_stat_quantiles(m).collect():
        values = sorted(x[r.column] for x in data if x.season == r.season and x[r.column] is not None)
        n = len(values)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)
