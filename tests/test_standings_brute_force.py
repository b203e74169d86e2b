"""League standings and rolling ratings against a direct Python reading of
their rules over the validated matches of a test scale."""

import pytest

from pitchlake.operators import features
from pitchlake.operators.matches import accepted_matches
from pitchlake.sources import tables
from tests.conftest import data_dir


def _sort_key(r):
    return (r.kickoff, r.match_id)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_standings_brute_force(spark, scale):
    loaded = accepted_matches(tables.match_rows(spark, data_dir(scale)))
    rows = loaded.select("match_id", "season", "league", "kickoff", "turn", "team_1", "team_2",
                         "goals_1", "goals_2").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.season, r.league), []).append(r)
    want = {}
    for group in groups.values():
        group.sort(key=_sort_key)
        block, prev, blocks = 0, None, []
        for i, r in enumerate(group):
            if i == 0:
                block = 1
            elif prev is None or r.turn is None or prev != r.turn:
                block += 1
            blocks.append(block)
            prev = r.turn
        points, seen = {}, {}
        ranks_after = {}
        for b in sorted(set(blocks)):
            for r, rb in zip(group, blocks):
                if rb != b:
                    continue
                for team, gf, ga in ((r.team_1, r.goals_1, r.goals_2), (r.team_2, r.goals_2, r.goals_1)):
                    seen[team] = True
                    if gf is not None and ga is not None:
                        points[team] = points.get(team, 0) + (3 if gf > ga else 1 if gf == ga else 0)
                    else:
                        points.setdefault(team, 0)
            table = {t: points.get(t, 0) for t in seen}
            ranks_after[b] = {t: 1 + sum(1 for p in table.values() if p > table[t]) for t in table}
        for r, b in zip(group, blocks):
            want[r.match_id] = (ranks_after[b][r.team_1], ranks_after[b][r.team_2])
    got = {r.match_id: (r.rank_1, r.rank_2) for r in features.league_standings(loaded).collect()}
    assert got == want


def test_rolling_ratings_brute_force(spark):
    view = features.team_matches(spark, data_dir("sf0.01"), with_ratings=True).collect()
    history = {}
    for r in view:
        history.setdefault((r.season, r.league, r.team), []).append(r)
    want = {}
    for rows in history.values():
        rows.sort(key=_sort_key)
        for i, r in enumerate(rows):
            frame = rows[max(0, i - 4):i + 1]
            avgs = []
            for k in range(11):
                vals = [x.ratings[k] for x in frame if x.ratings is not None and x.ratings[k] is not None]
                avgs.append(sum(vals) / len(vals) if vals else None)
            want[(r.match_id, r.side)] = avgs
    got = {(r.match_id, r.side): r.avg_ratings for r in
           features.rolling_player_ratings(features.team_matches(spark, data_dir("sf0.01"), True)).collect()}
    assert got.keys() == want.keys()
    for k, vals in want.items():
        for a, b in zip(got[k], vals):
            assert (a is None and b is None) or abs(a - b) < 1e-9, k
