"""Customer scores against a plain reading of their definition, and what the month ends' scores move.

All customers here are made up."""

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tarmac.functions.frames import latest_by
from tarmac.operators import rfm
from tarmac.plans.rfm import SNAPSHOT_KEYS


def plain_scores(rows, value):
    """Scores 1 to 5 of ``rows`` by ``value``, by exact percentiles, or by rank where these repeat."""
    rows = sorted(rows, key=lambda r: (value(r), r["identifier"]))
    n = len(rows)
    at = [divmod(Fraction((n - 1) * k, 5), 1) for k in range(6)]
    exact = lambda i: Fraction(value(rows[min(i, n - 1)]))
    edges = [exact(int(i)) + (exact(int(i) + 1) - exact(int(i))) * part for i, part in at]
    if len(set(edges)) == 6:
        return {r["identifier"]: 1 + sum(value(r) > e for e in edges[1:5]) for r in rows}
    return {r["identifier"]: 3 if n == 1 else max(1, -(-5 * i // (n - 1))) for i, r in enumerate(rows)}


@pytest.fixture
def periods(spark):
    rng = random.Random(11)
    month_ends = [dt.date(2024, m + 1, 1) - dt.timedelta(days=1) for m in range(1, 7)]
    rows = []
    for currency, customers in (("NPR", 150), ("USD", 40), ("INR", 3), ("EUR", 1)):
        for c in range(customers):
            changes = sorted(rng.sample(range(6), rng.randint(1, 3)))
            for i, k in enumerate(changes):
                until = month_ends[changes[i + 1] - 1] if i + 1 < len(changes) else month_ends[-1]
                rows.append((f"p{c * 7919 % 1000:03d}@mail.org", currency, month_ends[k], until, rng.choice([1, 1, 1, 2, 3 + c]),
                             float(rng.choice([50, rng.randint(1, 10_000)])), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 40) + 30 * k)))
    return spark.createDataFrame(rows, "identifier string, currency string, since date, until date, frequency long, revenue double, last_purchase date")


@pytest.mark.parametrize("cell_bits", [1, 10])
def test_scores_of_each_date_equal_a_plain_reading(periods, monkeypatch, cell_bits):
    monkeypatch.setattr(rfm, "CELL_BITS", cell_bits)
    got = [r.asDict() for r in rfm.rfm_scores(periods, rfm.at_month_ends).collect()]
    assert len(got) == rfm.at_month_ends(periods).count()
    for group in {(r["as_of"], r["currency"]) for r in got}:
        rows = [r for r in got if (r["as_of"], r["currency"]) == group]
        latest = max(r["last_purchase"] for r in rows)
        assert all(r["recency_days"] == (r["last_purchase"] - latest).days for r in rows)
        for score, value in (("r_score", "recency_days"), ("f_score", "frequency"), ("m_score", "revenue")):
            assert {r["identifier"]: r[score] for r in rows} == plain_scores(rows, lambda r: r[value]), (group, score)


def added_exchanges(df):
    """Exchanges by customer that Spark had to add for a step by customer."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "hashpartitioning(identifier" in line and "ENSURE_REQUIREMENTS" in line]


def test_first_snapshots_are_found_where_the_month_ends_are(periods):
    scored = rfm.rfm_scores(periods, rfm.at_month_ends)
    assert not added_exchanges(latest_by(scored, SNAPSHOT_KEYS, ["as_of"], ascending=True))


def test_history_compares_months_where_they_are(periods):
    scored = rfm.rfm_scores(periods.withColumn("pax", F.lit(1)), rfm.at_month_ends)
    assert not added_exchanges(rfm.segment_history(scored, latest=dt.date(2024, 6, 30)))


def test_values_are_staged_once_for_the_months_they_hold(spark):
    bought = dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("a@mail.org", "NPR", 1, 10.0, 1, bought, bought.date())],
                                 "identifier string, currency string, flight_booking_id long, netfare double, pax_no int, created_at timestamp, booking_date date")
    ltv = rfm.backfill_ltv(rows, dt.date(2023, 1, 31), dt.date(2024, 12, 31))
    assert ltv.count() == 1 and rfm.rfm_scores(ltv, rfm.at_month_ends).count() == 24
