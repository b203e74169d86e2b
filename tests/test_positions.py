"""Positions within groups stay exact when one group spans many partitions
(adaptive coalescing off, so the range sort really splits the data)."""

import random

import pytest

from pitchlake.functions.ranking import positions
from pitchlake.operators import betting


@pytest.fixture()
def many_partitions(spark):
    keys = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "false")
    spark.conf.set(keys[1], "16")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_positions_across_partitions(spark, many_partitions):
    random.seed(11)
    # One hot group with most rows, plus small groups; made-up ids.
    rows = [("hot" if i % 10 else f"g{i % 7}", random.randint(0, 50), f"id{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o int, id string").repartition(12)
    got = {r.id: (r.pos, r.group_size) for r in positions(df, ["g"], ["o", "id"]).collect()}
    groups = {}
    for g, o, i in rows:
        groups.setdefault(g, []).append((o, i))
    want = {}
    for g, members in groups.items():
        for p, (o, i) in enumerate(sorted(members), start=1):
            want[i] = (p, len(members))
    assert got == want


def test_best_band_across_partitions(spark, many_partitions):
    random.seed(12)
    rows = [(f"m{i:05d}", "s", "L", "1" if i % 5 else "X", round(random.uniform(1.01, 4.0), 2), random.random() < 0.4)
            for i in range(4000)]
    bets = spark.createDataFrame(
        [(m, s, lg, mk, o, w, round(o - 1, 2) if w else -1.0) for m, s, lg, mk, o, w in rows],
        "match_id string, season string, league string, market string, odds double, won boolean, profit double")
    got = {r.market: (r.bets, r.width, r.start_odds, r.end_odds, r.mean_profit)
           for r in betting.best_odds_band(bets.repartition(12), 0.2).collect()}
    for market in ("1", "X"):
        ordered = sorted((o, m, round(o - 1, 2) if w else -1.0) for m, _, _, mk, o, w in rows if mk == market)
        n, w = len(ordered), int(len(ordered) * 0.2)
        cents = [round(p * 100) for _, _, p in ordered]
        prefix = [0]
        for c in cents:
            prefix.append(prefix[-1] + c)
        best = None
        for s in range(n - w + 1):
            total = prefix[s + w] - prefix[s]
            q = (abs(total) * 20 + w) // (2 * w) * (1 if total >= 0 else -1) / 1000
            if best is None or q > best[0]:
                best = (q, ordered[s][0], ordered[s + w - 1][0])
        assert got[market] == (n, w, best[1], best[2], best[0])


def test_running_sums_across_partitions(spark, many_partitions):
    random.seed(13)
    # Made-up rows: one hot group, a null group and small groups.
    rows = [("hot" if i % 10 else (None if i % 20 == 0 else f"g{i % 7}"), random.randint(0, 50), f"id{i}",
             random.randint(0, 1)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o int, id string, v int").repartition(12)
    got = {r.id: (r.pos, r.running_v) for r in positions(df, ["g"], ["o", "id"], sum_of="v").collect()}
    groups = {}
    for g, o, i, v in rows:
        groups.setdefault(g, []).append((o, i, v))
    want = {}
    for members in groups.values():
        total = 0
        for p, (o, i, v) in enumerate(sorted(members), start=1):
            total += v
            want[i] = (p, total)
    assert got == want
