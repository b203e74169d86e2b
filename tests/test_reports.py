"""The betting report's sections and the assembly of stored rows."""

from pitchlake.operators import betting
from pitchlake.operators.matches import matches
from pitchlake.plans import betting_report
from tests.conftest import data_dir


def test_report_holds_every_section(spark):
    kept = matches(spark, data_dir("sf0.01"))
    counts = {r.section: r["count"] for r in betting_report.betting_report_job(spark, data_dir("sf0.01")).groupBy(
        "section").count().collect()}
    assert counts["bets"] == betting.settle_result_bets(kept).count()
    assert counts["line_profit"] == betting.line_profit(kept).count()
    assert counts["summary"] == counts["best_bands"] == 6
    assert {"odds_bins", "league_band_profit", "worst_leagues", "worst_league_votes"} <= counts.keys()
