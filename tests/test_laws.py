"""Jobs whose result is not one fixed table, checked against the laws they promise: the
approximate jobs against exact answers, the distributed position helper against a sort
done in Python, the segment history against a brute-force walk over the snapshots, and
booking consolidation against a direct reading of its rule."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import data_dir, duck
from tarmac.functions.frames import ordered_position
from tarmac.operators import rfm as rfm_ops
from tarmac.plans import rfm


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_identities_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {(r.booking_date, r.device): r.identities
           for r in rfm.approx_daily_distinct_identities(spark, path).collect()}
    exact = duck(path).execute("""
        SELECT CAST(created_at AS DATE) AS d,
               CASE WHEN lower(type) = 'web' THEN 'Web' ELSE 'Mobile' END AS device,
               count(DISTINCT coalesce(lower(trim(email)), trim(contact))) AS n
        FROM bookings GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for d, device, n in exact:
        est = got[(d, device)]
        if n == 0:
            assert est == 0
        else:
            assert abs(est - n) <= 0.05 * n, (d, device, est, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_fare_percentiles_rank_error(spark, folder):
    path = data_dir(folder)
    got = {(r.sector, r.class_id): r for r in rfm.approx_fare_percentiles(spark, path).collect()}
    rows = duck(path).execute("""
        SELECT sector, upper(class_id) AS c, list(netfare ORDER BY netfare) FILTER (WHERE netfare IS NOT NULL),
               count(*) FROM (SELECT DISTINCT * FROM tickets) GROUP BY ALL""").fetchall()
    assert len(got) == len(rows)
    for sector, cls, values, n in rows:
        r = got[(sector, cls)]
        assert r.tickets == n
        if not values:
            assert r.p50 is None and r.p90 is None
            continue
        m = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (sector, cls, q, v)
            tol = 0.01 * m
            assert min(abs(k - target) for k in ranks) <= max(tol, 1), (sector, cls, q, v, target)


def test_ordered_position_matches_sort(spark):
    # One group holds most rows and many values tie, the case a per-group window would
    # gather into one task; nulls sort first as in Spark's ascending order.
    rnd = random.Random(7)
    rows = [("hot", rnd.choice([1, 2, 2, 3, None]), i) for i in range(3000)]
    rows += [(f"g{i % 17}", rnd.randint(0, 50), 10_000 + i) for i in range(400)]
    rows += [(None, 5, 20_000), (None, None, 20_001)]
    df = spark.createDataFrame(rows, "grp string, v int, id int")
    got = {r.id: (r._pos, r._n) for r in
           ordered_position(df, ["grp"], ["v", "id"], num_partitions=7, with_size=True).collect()}
    expected = {}
    groups = {}
    for g, v, i in rows:
        groups.setdefault(g, []).append((v is not None, v if v is not None else 0, i))
    for members in groups.values():
        for pos, (_, _, i) in enumerate(sorted(members)):
            expected[i] = (pos, len(members))
    assert got == expected


def _brute_history(snaps):
    """Category change flags and month deltas by walking each customer's snapshots in order."""
    def category(r, f, m):
        if r >= 4 and f >= 4 and m >= 4:
            return "Champions"
        if f >= 4:
            return "Loyal Customers"
        if r >= 4 and 2 <= f <= 3:
            return "Potential Loyalists"
        if r >= 4 and f == 1:
            return "New Customers"
        if r <= 2 and f >= 3:
            return "At Risk"
        if r <= 2 and f <= 2:
            return "Hibernating"
        return "Need Attention"
    last = max(s[0] for s in snaps)
    out = {}
    by_key = {}
    for s in snaps:
        by_key.setdefault((s[1], s[2]), []).append(s)
    for key, rows in by_key.items():
        prev = None
        for as_of, _, _, freq, rev, pax, _rec, r, f, m in sorted(rows):
            cat = category(r, f, m)
            changed = prev is not None and prev[0] != cat
            out[(as_of, *key)] = (cat, changed, changed and as_of == last,
                                  round(rev - (prev[1] if prev else 0.0), 2),
                                  freq - (prev[2] if prev else 0), pax - (prev[3] if prev else 0))
            prev = (cat, rev, freq, pax)
    return out


def test_segment_history_matches_brute_force(spark):
    # Made-up monthly snapshots: one customer changes segment in the last month, one earlier,
    # one has a single snapshot, and two currencies share an identifier.
    j, f, m = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
    snaps = [
        (j, "a@x", "NPR", 1, 100.0, 1, 0, 4, 1, 2),
        (f, "a@x", "NPR", 2, 150.5, 2, 0, 4, 2, 3),
        (m, "a@x", "NPR", 4, 300.25, 5, -3, 5, 4, 4),
        (j, "a@x", "USD", 1, 20.0, 1, -10, 1, 1, 1),
        (f, "a@x", "USD", 1, 20.0, 1, -39, 1, 1, 1),
        (m, "a@x", "USD", 1, 20.0, 1, -70, 1, 1, 1),
        (f, "b@y", "NPR", 3, 90.0, 4, -1, 3, 3, 3),
        (m, "b@y", "NPR", 3, 90.0, 4, -31, 2, 3, 3),
        (m, "c@z", "NPR", 1, 10.0, 1, 0, 5, 1, 1),
    ]
    schema = ("as_of date, identifier string, currency string, frequency bigint, revenue double, pax bigint, "
              "recency_days int, r_score int, f_score int, m_score int")
    df = spark.createDataFrame(snaps, schema)
    expected = _brute_history(snaps)
    for latest in (None, m):
        got = {(r.as_of, r.identifier, r.currency): (r.category, r.changed, r.changed_this_month, r.revenue_month,
                                                     r.bookings_month, r.pax_month)
               for r in rfm_ops.segment_history(df, latest=latest).collect()}
        assert got == expected


def test_month_end():
    assert rfm_ops.month_end(dt.date(2024, 2, 3)) == dt.date(2024, 2, 29)
    assert rfm_ops.month_end(dt.date(2023, 12, 31)) == dt.date(2023, 12, 31)


def test_segment_history_job_law(spark):
    """On the real tables: the month deltas of a customer add up to their lifetime values at
    the last snapshot, and change flags only appear after a first snapshot."""
    h = rfm.rfm_segment_history(spark, data_dir("sf0.001"))
    sums = h.groupBy("identifier", "currency").agg(
        F.round(F.sum("revenue_month"), 2).alias("rev"), F.sum("bookings_month").alias("freq"),
        F.sum("pax_month").alias("pax"), F.max("as_of").alias("last"))
    final = h.select("identifier", "currency", F.col("as_of").alias("last"), F.col("revenue").alias("rev0"),
                     F.col("frequency").alias("freq0"), F.col("pax").alias("pax0"))
    bad = sums.join(final, ["identifier", "currency", "last"]).filter(
        (F.abs(F.col("rev") - F.col("rev0")) > 0.05) | (F.col("freq") != F.col("freq0")) | (F.col("pax") != F.col("pax0")))
    assert bad.count() == 0
    firsts = h.withColumn("_first", F.min("as_of").over(Window.partitionBy("identifier", "currency")))
    assert firsts.filter((F.col("as_of") == F.col("_first")) & F.col("changed")).count() == 0


def test_consolidate_bookings_matches_brute_force(spark):
    # Made-up bookings: void copies with and without an identified twin, blank-text contacts,
    # and rows without a booking id, which form one group as in SQL.
    from tarmac.operators.sales import consolidate_bookings
    rows = [
        (1, "B1", 0, None, None), (2, "B1", 5, "a@x", None), (3, "B2", 0, " ", ""), (4, "B2", 0, None, None),
        (5, "B3", 0, None, "98"), (6, None, 0, None, None), (7, None, 9, "z@z", None), (8, None, 0, "", None),
        (9, "B4", 0, None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, booking_id string, user_id bigint, email string, contact string")

    def void(r):
        return r[2] == 0 and not (r[3] or "").strip() and not (r[4] or "").strip()
    has_identified = {}
    for r in rows:
        has_identified[r[1]] = has_identified.get(r[1], False) or not void(r)
    expected = {r[0] for r in rows if not void(r) or not has_identified[r[1]]}
    assert {r.id for r in consolidate_bookings(df).collect()} == expected
