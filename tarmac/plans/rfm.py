"""Customer value and RFM jobs over tickets and consolidated bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import identity_key, month_start, round2, utc_date
from tarmac.functions.frames import cut_lineage
from tarmac.operators import loads, rfm
from tarmac.operators.sales import consolidate_bookings
from tarmac.plans.commerce import _CONSOLIDATED_SQL, _IDENT
from tarmac.sources.parts import new_home, read_parts
from tarmac.sources.sinks import publish, publish_all
from tarmac.sources.tables import read

AS_OF = dt.date(2024, 12, 31)
BACKFILL_FIRST = dt.date(2023, 1, 31)


def _rows(spark, folder, as_of=AS_OF):
    return rfm.customer_rows(read(spark, folder, "tickets"), read(spark, folder, "bookings"), as_of)


_LTV_COLS = ("identifier", "currency", "frequency", "revenue", "pax", "first_purchase", "last_purchase",
             "recency_days")


def customer_ltv(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Lifetime value per customer identifier and currency as of a date."""
    return rfm.customer_ltv(_rows(spark, folder, as_of)).select(*_LTV_COLS)


_ROWS_SQL = f"""
  SELECT b.identifier, t.currency, t.flight_booking_id, t.netfare, t.pax_no, t.sector, t.created_at,
         CAST(b.created_at AS DATE) AS booking_date
  FROM (SELECT DISTINCT * FROM tickets) t
  JOIN (SELECT id, created_at, {_IDENT} AS identifier FROM ({_CONSOLIDATED_SQL})) b ON t.flight_booking_id = b.id
  WHERE b.identifier IS NOT NULL
"""

_LTV_SQL = f"""
  SELECT g.*, (g.last_purchase - max(g.last_purchase) OVER (PARTITION BY g.currency))::INT AS recency_days
  FROM (
    SELECT identifier, currency, count(DISTINCT flight_booking_id) AS frequency, round(sum(netfare), 2) AS revenue,
      (SELECT sum(mp) FROM (SELECT max(r2.pax_no) AS mp FROM r r2 WHERE r2.identifier = r.identifier
          AND r2.currency = r.currency GROUP BY r2.flight_booking_id))::BIGINT AS pax,
      min(booking_date) AS first_purchase, max(booking_date) AS last_purchase
    FROM r GROUP BY identifier, currency) g
"""

CUSTOMER_LTV_SQL = f"""
WITH r AS ({_ROWS_SQL} AND t.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
{_LTV_SQL}
"""


def _score_sql(value: str, out: str, src: str, part: str = "currency") -> str:
    return f"""
  SELECT s.*, CASE WHEN e.dup THEN (CASE WHEN s.n = 1 THEN 3 ELSE greatest(1, ceil((s.rk - 1) * 5.0 / (s.n - 1)))::INT END)
      ELSE 1 + (s.{value} > e.q[2])::INT + (s.{value} > e.q[3])::INT + (s.{value} > e.q[4])::INT + (s.{value} > e.q[5])::INT
      END AS {out}
  FROM (SELECT x.* EXCLUDE (rk, n), row_number() OVER (PARTITION BY {part} ORDER BY {value}, identifier) AS rk,
               count(*) OVER (PARTITION BY {part}) AS n FROM {src} x) s
  JOIN (SELECT {part}, q, (q[1] = q[2] OR q[2] = q[3] OR q[3] = q[4] OR q[4] = q[5] OR q[5] = q[6]) AS dup
        FROM (SELECT {part}, quantile_cont({value}::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS q FROM {src} GROUP BY {part}))
    e USING ({part.split(',')[0].strip()}{''.join(', ' + p.strip() for p in part.split(',')[1:])})
"""


def _scores_sql(ltv_cte: str, part: str = "currency") -> str:
    return f"""
{ltv_cte},
l0 AS (SELECT *, 0 AS rk, 0 AS n FROM l),
s1 AS ({_score_sql('recency_days', 'r_score', 'l0', part)}),
s2 AS ({_score_sql('frequency', 'f_score', 's1', part)}),
s3 AS ({_score_sql('revenue', 'm_score', 's2', part)})
"""


def rfm_quintile_scores(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 within currency and their m-f-r text."""
    return rfm.rfm_scores(rfm.customer_ltv(_rows(spark, folder, as_of))).select(
        "identifier", "currency", "r_score", "f_score", "m_score", "rfm_score")


RFM_QUINTILE_SCORES_SQL = _scores_sql(f"WITH r AS ({_ROWS_SQL} AND t.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'), l AS ({_LTV_SQL})") + """
SELECT identifier, currency, r_score, f_score, m_score,
  m_score::VARCHAR || f_score::VARCHAR || r_score::VARCHAR AS rfm_score FROM s3
"""


def rfm_quintile_ranges(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Minimum and maximum frequency, |recency| and value per currency and score level."""
    s = rfm.rfm_scores(rfm.customer_ltv(_rows(spark, folder, as_of)))
    return rfm.quintile_ranges(s).select("currency", "level", "f_min", "f_max", "r_min", "r_max", "m_min", "m_max")


RFM_QUINTILE_RANGES_SQL = _scores_sql(f"WITH r AS ({_ROWS_SQL} AND t.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'), l AS ({_LTV_SQL})") + """
, lv AS (SELECT DISTINCT currency, lvl AS level FROM s3, (SELECT unnest([r_score, f_score, m_score]) AS lvl))
SELECT lv.currency, lv.level,
  (SELECT min(frequency) FROM s3 WHERE s3.currency = lv.currency AND f_score = lv.level) AS f_min,
  (SELECT max(frequency) FROM s3 WHERE s3.currency = lv.currency AND f_score = lv.level) AS f_max,
  (SELECT min(abs(recency_days)) FROM s3 WHERE s3.currency = lv.currency AND r_score = lv.level)::INT AS r_min,
  (SELECT max(abs(recency_days)) FROM s3 WHERE s3.currency = lv.currency AND r_score = lv.level)::INT AS r_max,
  (SELECT min(revenue) FROM s3 WHERE s3.currency = lv.currency AND m_score = lv.level) AS m_min,
  (SELECT max(revenue) FROM s3 WHERE s3.currency = lv.currency AND m_score = lv.level) AS m_max
FROM lv
"""


def rfm_month_end_backfill(spark: SparkSession, folder: str, first: dt.date = BACKFILL_FIRST,
                           last: dt.date = AS_OF) -> DataFrame:
    """Customer value and RFM scores recomputed as of every month end from ``first`` to ``last``."""
    rows = rfm.customer_rows(read(spark, folder, "tickets"), read(spark, folder, "bookings"))
    return rfm.rfm_scores(rfm.backfill_ltv(rows, first, last), rfm.at_month_ends).select(
        "as_of", "identifier", "currency", "frequency", "revenue", "recency_days", "rfm_score")


RFM_MONTH_END_BACKFILL_SQL = f"""
WITH me AS (SELECT (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS as_of
            FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)),
ra AS ({_ROWS_SQL}),
r AS (SELECT me.as_of, ra.* FROM ra JOIN me ON ra.created_at < (me.as_of + INTERVAL 1 DAY)::TIMESTAMPTZ),
pb AS (SELECT as_of, identifier, currency, flight_booking_id, max(pax_no) AS mp FROM r GROUP BY ALL),
g AS (SELECT as_of, identifier, currency, count(DISTINCT flight_booking_id) AS frequency, round(sum(netfare), 2) AS revenue,
        max(booking_date) AS last_purchase FROM r GROUP BY ALL),
l AS (SELECT g.*, (last_purchase - max(last_purchase) OVER (PARTITION BY as_of, currency))::INT AS recency_days FROM g)
""" + """,
l0 AS (SELECT *, 0 AS rk, 0 AS n FROM l),
s1 AS (""" + _score_sql('recency_days', 'r_score', 'l0', 'as_of, currency') + """),
s2 AS (""" + _score_sql('frequency', 'f_score', 's1', 'as_of, currency') + """),
s3 AS (""" + _score_sql('revenue', 'm_score', 's2', 'as_of, currency') + """)
SELECT as_of, identifier, currency, frequency, revenue, recency_days,
  m_score::VARCHAR || f_score::VARCHAR || r_score::VARCHAR AS rfm_score FROM s3
"""


def rfm_segment_history(spark: SparkSession, folder: str, first: dt.date = BACKFILL_FIRST,
                        last: dt.date = AS_OF) -> DataFrame:
    """Monthly RFM snapshots with segment category, change flags and the month's revenue,
    bookings and passengers per customer and currency."""
    rows = rfm.customer_rows(read(spark, folder, "tickets"), read(spark, folder, "bookings"))
    snaps = rfm.rfm_scores(rfm.backfill_ltv(rows, first, last), rfm.at_month_ends)
    return rfm.segment_history(snaps, latest=rfm.month_end(last)).select(
        "as_of", "identifier", "currency", "frequency", "revenue", "pax", "recency_days", "rfm_score", "category",
        "changed", "changed_this_month", "revenue_month", "bookings_month", "pax_month")


def rfm_segment_ranges(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers and the ranges of lifetime revenue, frequency and recency per currency and
    segment category at the month end of ``as_of`` (the latest snapshot of the segment
    history, computed directly rather than through every earlier month)."""
    scored = rfm.rfm_scores(rfm.customer_ltv(_rows(spark, folder, rfm.month_end(as_of))))
    return rfm.segment_ranges(scored).select(
        "currency", "category", "customers", "revenue_min", "revenue_max", "frequency_min", "frequency_max",
        "recency_min", "recency_max")


RFM_SEGMENT_RANGES_SQL = _scores_sql(f"WITH r AS ({_ROWS_SQL} AND t.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'), l AS ({_LTV_SQL})") + """
, c AS (SELECT *, CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN f_score >= 4 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
    WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
    WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating'
    ELSE 'Need Attention' END AS category FROM s3)
SELECT currency, category, count(*) AS customers, min(revenue) AS revenue_min, max(revenue) AS revenue_max,
  min(frequency) AS frequency_min, max(frequency) AS frequency_max,
  min(abs(recency_days))::INT AS recency_min, max(abs(recency_days))::INT AS recency_max
FROM c GROUP BY currency, category
"""


def customer_sector_preference(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Purchases and latest purchase per customer, currency and direction-free sector pair."""
    return rfm.sector_preference(_rows(spark, folder, as_of)).select(
        "identifier", "currency", "sector_pair", "purchases", "last_purchase", "recent_rank", "sectors", "sector_kind")


CUSTOMER_SECTOR_PREFERENCE_SQL = f"""
WITH r AS ({_ROWS_SQL} AND t.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
p AS (SELECT *, least(split_part(sector, '-', 1), split_part(sector, '-', 2)) || '-' ||
                greatest(split_part(sector, '-', 1), split_part(sector, '-', 2)) AS sector_pair FROM r),
g AS (SELECT identifier, currency, sector_pair, count(DISTINCT flight_booking_id) AS purchases,
        max(booking_date) AS last_purchase FROM p GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY identifier, currency ORDER BY last_purchase DESC))::INT AS recent_rank,
  count(*) OVER (PARTITION BY identifier, currency) AS sectors,
  CASE WHEN count(*) OVER (PARTITION BY identifier, currency) = 1 THEN 'Single' ELSE 'Multi' END AS sector_kind
FROM g
"""


def monthly_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ticket revenue against the part attributed to identified customers."""
    t = read(spark, folder, "tickets").dropDuplicates(["id"])
    b = consolidate_bookings(read(spark, folder, "bookings")).select(
        F.col("id").alias("_bid"), identity_key().alias("identifier"), "created_at")
    j = t.select("id", "flight_booking_id", "currency", "netfare").join(
        b, F.col("flight_booking_id") == F.col("_bid"), "inner")
    g = j.groupBy(month_start(utc_date("created_at")).alias("month"), "currency").agg(
        round2(F.sum("netfare")).alias("all_revenue"),
        round2(F.sum(F.when(F.col("identifier").isNotNull(), F.col("netfare")))).alias("identified_revenue"),
        F.countDistinct("id").alias("tickets"))
    return g.withColumn("gap", round2(F.col("all_revenue") - F.coalesce("identified_revenue", F.lit(0.0)))).select(
        "month", "currency", "all_revenue", "identified_revenue", "gap", "tickets")


MONTHLY_REVENUE_RECONCILIATION_SQL = f"""
WITH j AS (
  SELECT t.id, t.currency, t.netfare, b.identifier, b.created_at
  FROM (SELECT DISTINCT * FROM tickets) t
  JOIN (SELECT id, created_at, {_IDENT} AS identifier FROM ({_CONSOLIDATED_SQL})) b ON t.flight_booking_id = b.id)
SELECT date_trunc('month', CAST(created_at AS DATE))::DATE AS month, currency, round(sum(netfare), 2) AS all_revenue,
  round(sum(CASE WHEN identifier IS NOT NULL THEN netfare END), 2) AS identified_revenue,
  round(round(sum(netfare), 2) - coalesce(round(sum(CASE WHEN identifier IS NOT NULL THEN netfare END), 2), 0), 2) AS gap,
  count(DISTINCT id) AS tickets
FROM j GROUP BY 1, 2
"""


def approx_daily_distinct_identities(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct booking identities per booking day and device (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    from tarmac.functions.columns import device
    b = read(spark, folder, "bookings")
    return b.groupBy(utc_date("created_at").alias("booking_date"), device("type").alias("device")).agg(
        F.approx_count_distinct(identity_key(), rsd).alias("identities"))


def approx_fare_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile net fare per sector and class; rank error at
    most n / ``accuracy``."""
    t = read(spark, folder, "tickets").select("id", "sector", "class_id", "netfare").dropDuplicates()
    g = t.groupBy("sector", F.upper("class_id").alias("class_id")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("netfare", [0.5, 0.9], accuracy).alias("_p"))
    return g.select("sector", "class_id", "tickets", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def rfm_overall_score(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One score from 1 to 5 per customer and currency, from the rank of the combined scores."""
    return rfm.overall_score(rfm_quintile_scores(spark, folder, as_of)).select("identifier", "currency", "rfm_score", "overall_score")


RFM_OVERALL_SCORE_SQL = f"""
SELECT identifier, currency, rfm_score, CASE WHEN n = 1 THEN 3 ELSE greatest(1, ceil(5.0 * (p - 1) / (n - 1))) END::INT AS overall_score
FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY rfm_score, identifier) AS p, count(*) OVER (PARTITION BY currency) AS n
      FROM ({RFM_QUINTILE_SCORES_SQL}))
"""


def customer_segment_sectors(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Current customer segments with each customer's sectors ranked by recency and frequency."""
    rows = cut_lineage(_rows(spark, folder, as_of).drop("id", "created_at"))
    return rfm.segment_sectors(rfm.sector_preference(rows), rfm.rfm_scores(rfm.customer_ltv(rows))).select(
        "identifier", "currency", "sector_pair", "rfm_score", "segment", "purchases", "recent_rank", "frequent_rank",
        "sector_kind", "identifier_kind")


CUSTOMER_SEGMENT_SECTORS_SQL = f"""
SELECT identifier, currency, sector_pair, rfm_score,
  CASE {" ".join(f"WHEN {rule} THEN '{name}'" for name, rule in rfm.SEGMENTS)} ELSE 'Need Attention' END AS segment,
  purchases, recent_rank, (rank() OVER (PARTITION BY identifier ORDER BY purchases DESC))::INT AS frequent_rank, sector_kind,
  CASE WHEN identifier LIKE '%@%' THEN 'Email' ELSE 'Contact' END AS identifier_kind
FROM ({CUSTOMER_SECTOR_PREFERENCE_SQL}) JOIN ({RFM_QUINTILE_SCORES_SQL}) USING (identifier, currency)
"""


def publish_segment_sectors(spark: SparkSession, folder: str, out: str) -> dict:
    """Write customers with their segments, and their sectors, as separate tables."""
    rows = cut_lineage(customer_segment_sectors(spark, folder))
    customers = rows.select("identifier", "currency", "identifier_kind", "rfm_score", "segment").distinct()
    return publish_all({"customers": customers, "sectors": rows.drop("identifier_kind", "rfm_score", "segment")}, out)


def customer_transaction_history(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Purchases of every identified customer: what, when, for how much and for how many passengers."""
    return rfm.transaction_history(_rows(spark, folder, as_of))


CUSTOMER_TRANSACTION_HISTORY_SQL = f"""
SELECT flight_booking_id, sector, currency, min(identifier) AS identifier, min(booking_date) AS booked_on,
  round(sum(netfare), 2) AS revenue, max(pax_no)::INT AS passengers
FROM ({_ROWS_SQL} AND t.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') GROUP BY 1, 2, 3
"""


#: A customer's snapshot is stored again only when one of these is new.
SNAPSHOT_KEYS = ("identifier", "currency", "rfm_score", "revenue")


def segment_snapshot_append(spark: SparkSession, folder: str, store: str | None = None, first: dt.date = BACKFILL_FIRST,
                            last: dt.date = AS_OF) -> DataFrame:
    """The history of customer segments after the runs of all month ends from ``first`` to ``last``.

    ``store`` is the folder of the history; a run adds only customers whose value or score is new,
    and writes the current row of every customer to the table ``current`` in it.  Without a
    ``store`` the history starts anew."""
    store = store or new_home(spark, "segment_history")
    snapshots = rfm_month_end_backfill(spark, folder, first, last)
    loads.append_snapshots(snapshots, f"{store}/history", SNAPSHOT_KEYS)
    stored = read_parts(spark, f"{store}/history")
    history = rfm.snapshot_changes(snapshots if stored is None else stored)  # nothing is stored while there are no customers
    publish(history.filter("is_current").drop("is_current"), f"{store}/current")
    return history


SEGMENT_SNAPSHOT_APPEND_SQL = f"""
WITH b AS ({RFM_MONTH_END_BACKFILL_SQL}),
s AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY identifier, currency, rfm_score, revenue ORDER BY as_of) = 1)
SELECT *, coalesce(rfm_score <> lag(rfm_score) OVER w, false) AS changed, changed AND as_of = max(as_of) OVER () AS changed_this_month,
  lead(as_of) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY identifier, currency ORDER BY as_of)
"""
