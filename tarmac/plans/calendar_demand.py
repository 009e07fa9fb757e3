"""Event calendar and demand jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import utc_date
from tarmac.functions.frames import cut_lineage
from tarmac.operators import calendar, forecast
from tarmac.operators import sales as sales_ops
from tarmac.sources.parts import table_home
from tarmac.sources.sinks import publish
from tarmac.sources.tables import read


def festival_event_status(spark: SparkSession, folder: str) -> DataFrame:
    """Major, coming or post event status of each calendar day from its neighbours."""
    return calendar.event_status(read(spark, folder, "festival_calendar")).select(
        "cal_date", "status", "event_name", "is_public_holiday")


_STATUS_SQL = """
  WITH d AS (SELECT cal_date, max(is_public_holiday) AS is_public_holiday,
                    min(CASE WHEN event_name IS NOT NULL AND event_name <> 'Local Fair' THEN event_name END) AS ev
             FROM festival_calendar GROUP BY cal_date)
  SELECT d.cal_date,
    CASE WHEN d.ev IS NOT NULL THEN 'MajorEvent' WHEN coalesce(n1.ev, n2.ev) IS NOT NULL THEN 'EventComing'
         WHEN coalesce(p1.ev, p2.ev) IS NOT NULL THEN 'PostEvent' ELSE 'NoEvent' END AS status,
    coalesce(d.ev, n1.ev, n2.ev, p1.ev, p2.ev) AS event_name, d.is_public_holiday
  FROM d
  LEFT JOIN d n1 ON n1.cal_date = d.cal_date + 1 AND n1.ev IS NOT NULL
  LEFT JOIN d n2 ON n2.cal_date = d.cal_date + 2 AND n2.ev IS NOT NULL
  LEFT JOIN d p1 ON p1.cal_date = d.cal_date - 1 AND p1.ev IS NOT NULL
  LEFT JOIN d p2 ON p2.cal_date = d.cal_date - 2 AND p2.ev IS NOT NULL
"""

FESTIVAL_EVENT_STATUS_SQL = _STATUS_SQL


def festival_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Festival labels spread over their windows, ranked within festival and year."""
    return calendar.festival_windows(read(spark, folder, "festival_calendar"))


def rolling_sector_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Booking-detail signals per sector and minute with the trailing 15-minute count."""
    s = calendar.detail_signals(read(spark, folder, "booking_details"))
    return calendar.rolling_demand(s).select("sector", "signal_minute", "signals_at", "demand_15m")


_DEMAND_SQL = """
  WITH s AS (SELECT sector_pair AS sector, date_trunc('minute', created_at) AS signal_minute
             FROM (SELECT DISTINCT * FROM booking_details)),
  g AS (SELECT sector, signal_minute, count(*) AS signals_at FROM s GROUP BY ALL)
  SELECT sector, signal_minute, signals_at,
    (sum(signals_at) OVER (PARTITION BY sector ORDER BY epoch(signal_minute) RANGE BETWEEN 900 PRECEDING AND CURRENT ROW))::BIGINT AS demand_15m
  FROM g
"""

ROLLING_SECTOR_DEMAND_SQL = _DEMAND_SQL


def sales_with_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket sale with the sector demand at booking time and event statuses."""
    demand = rolling_sector_demand(spark, folder)
    status = calendar.event_status(read(spark, folder, "festival_calendar"))
    return calendar.sales_with_demand(read(spark, folder, "tickets"), read(spark, folder, "bookings"), demand, status)


SALES_WITH_DEMAND_SQL = f"""
WITH dm AS ({_DEMAND_SQL}), st AS ({_STATUS_SQL}),
t AS (SELECT DISTINCT id, flight_booking_id, sector, netfare, tax, flight_date FROM tickets),
j AS (SELECT t.*, b.created_at, b.noofpax, date_trunc('minute', b.created_at) AS minute FROM t JOIN bookings b ON t.flight_booking_id = b.id)
SELECT j.id, j.sector, j.minute,
  (coalesce(dm.demand_15m, 0) + CASE WHEN j.noofpax > 1 THEN j.noofpax - 1 ELSE 0 END)::BIGINT AS demand,
  j.netfare AS gross, j.netfare - j.tax AS pre_tax, sb.status AS booking_status, sf.status AS flight_status
FROM j LEFT JOIN dm ON dm.sector = j.sector AND dm.signal_minute = j.minute
LEFT JOIN st sb ON sb.cal_date = CAST(j.created_at AS DATE)
LEFT JOIN st sf ON sf.cal_date = try_strptime(j.flight_date, '%d-%b-%Y')::DATE
"""


SALES_HISTORY = (dt.date(2023, 1, 1), dt.date(2024, 11, 30))
NEXT_MONTH = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
#: Days that a level may cover, the steadiest first; the one with the least error on held-out days is taken.
LEVEL_WINDOWS = (700, 365, 120)


def sector_sales_forecast(spark: SparkSession, folder: str, history=SALES_HISTORY, ahead=NEXT_MONTH, out: str | None = None) -> DataFrame:
    """Expected ticket sales per sector and device for each day of ``ahead``, beside the true ones.

    The errors on the last days of the history, for each way to take the level, are written to ``out``."""
    series = ["sector", "device"]
    hourly = sales_ops.hourly_sector_sales(read(spark, folder, "tickets"), read(spark, folder, "bookings"))
    daily = cut_lineage(hourly.groupBy(*series, utc_date("sale_hour").alias("sale_date")).agg(F.sum("ticket_rows").alias("sales")))
    status = calendar.event_status(read(spark, folder, "festival_calendar"))
    errors = forecast.backtest(daily, status, history, series, LEVEL_WINDOWS)
    publish(spark.createDataFrame(errors, "level_days int, squared_error double"), out or table_home(spark, "forecast_errors", folder))
    best = min(errors, key=lambda e: e[1])[0]
    return forecast.with_true_sales(forecast.forecast_sales(daily, status, history, ahead, series, best), daily, series).select(
        *series, "sale_date", "forecast", "sales")
