"""Season files in and out, re-fetch lists, the refreshed table, bookmakers and season-by-season models."""

import random
import re

from pyspark.sql import functions as F

from pitchlake.operators import bookmakers


def test_bookmakers_share_the_best_price(spark):
    def offer(title, *prices):
        cells = "".join(f'<a class="oddsCell__odd">{p}</a>' for p in prices)
        return f'<div class="ui-table__row"><a class="prematchLink" title="{title}"></a>{cells}</div>'

    # A made-up page: one bookmaker twice, one with a missing price.
    html = offer("A", 9, 9, 9) + offer(" A ", 2.0, 4.0, 4.0) + offer("B", 2.0, 3.0, 5.0) + offer("C", "-", 3, 3)
    page = spark.sql("select 1L as fetch_id, 'm' as match_id, '1x2' as tab, timestamp_ntz'2024-01-01' as fetched_at").withColumn(
        "html", F.lit(html))
    got = {r.bookmaker: tuple(r)[1:] for r in bookmakers.bookmaker_comparison(page).collect()}
    assert got["A"] == (1, 0.0, 1, 1, 0) and got["B"][0] == 1 and got["B"][2:] == (1, 0, 1) and len(got) == 2
