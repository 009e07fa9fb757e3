"""Trailing-window demand checked against a brute-force count, with signals on both sides
of midnight (where the window crosses from one day's partition into the next)."""

import datetime as dt
import random

from tarmac.operators.calendar import rolling_demand


def test_rolling_demand_matches_brute_force(spark):
    # Made-up signals: one busy sector around midnight, a quiet one, and repeats at one minute.
    rnd = random.Random(11)
    base = dt.datetime(2024, 5, 1, 23, 40)
    rows = [("HOT", base + dt.timedelta(minutes=rnd.randint(0, 50))) for _ in range(400)]
    rows += [("COLD", base + dt.timedelta(minutes=rnd.randint(0, 2000))) for _ in range(60)]
    rows += [("HOT", dt.datetime(2024, 5, 2, 0, 0))] * 5
    df = spark.createDataFrame(rows, "sector string, signal_minute timestamp")
    got = {(r.sector, r.signal_minute): (r.signals_at, r.demand_15m) for r in rolling_demand(df).collect()}
    counts = {}
    for k, t in rows:
        counts[(k, t)] = counts.get((k, t), 0) + 1
    expected = {}
    for (k, t), n in counts.items():
        window = sum(c for (k2, t2), c in counts.items()
                     if k2 == k and t - dt.timedelta(seconds=900) <= t2 <= t)
        expected[(k, t)] = (n, window)
    assert got == expected
