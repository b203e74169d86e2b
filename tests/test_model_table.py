"""The pre-match model table takes each team's values from its previous match
(strictly earlier, any season or league) and the opponent's from that match."""

from pitchlake.operators import impute
from pitchlake.operators.matches import accepted_matches
from pitchlake.plans import season_tables
from pitchlake.session import checkpointed
from pitchlake.sources import tables
from tests.conftest import data_dir


def test_prefixes_come_from_the_previous_match(spark):
    clean = checkpointed(season_tables.clean_match_table(accepted_matches(tables.match_rows(spark, data_dir("odd")))))
    form = {(r.match_id, r.side): r for r in season_tables.form_rows(clean).collect()}
    rows_by_team = {}
    for (mid, side), r in form.items():
        rows_by_team.setdefault(r.team, []).append(r)
    model = {r.match_id: r for r in season_tables.model_table(clean).collect()}
    assert len(model) == clean.count() and len(model[next(iter(model))]) == 191

    def previous(team, kickoff):
        earlier = [r for r in rows_by_team.get(team, []) if r.kickoff < kickoff]
        return max(earlier, key=lambda r: (r.kickoff, r.match_id)) if earlier else None

    checked = 0
    for (mid, side), r in form.items():
        own, opp = ("1_", "3_") if side == 1 else ("2_", "4_")
        prev = previous(r.team, r.kickoff)
        row = model[mid]
        for value in ("total_points", "goals", "player_3", "ranking"):
            if prev is None:
                assert row[own + value] is None and row[opp + value] is None
            else:
                assert row[own + value] == getattr(prev, value)
                assert row[opp + value] == getattr(form[(prev.match_id, 3 - prev.side)], value)
        checked += prev is not None
    assert checked > 0


def test_rating_fills_read_parsed_lineups(spark, monkeypatch):
    """Each fill reads its rows twice, so lineups left to parse would be parsed again for every reader."""
    plans, fill = [], impute.fill_ratings_by_result

    def seen(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return fill(rows)

    monkeypatch.setattr(impute, "fill_ratings_by_result", seen)
    season_tables.clean_match_table(accepted_matches(tables.match_rows(spark, data_dir("sf0.001"))))
    assert len(plans) == 1 and "team_1_line_0" not in plans[0]
