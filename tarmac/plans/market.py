"""Competitor market jobs over ``airline_pax``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import star
from tarmac.sources.tables import read


def _valid(spark, folder):
    return star.valid_traffic(read(spark, folder, "airline_pax"))


def airline_sector_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers, counted flights and seat occupancy per date, sector and airline."""
    return star.airline_sector_summary(_valid(spark, folder)).select(
        "flight_date", "sector_code", "airline_code", "airline_name", "passengers", "flights", "occupancy_pct")


AIRLINE_SECTOR_SUMMARY_SQL = """
SELECT flight_date, sector_code, airline_code, max(airline_name) AS airline_name,
       sum(pax)::BIGINT AS passengers, count(*)::BIGINT AS flights,
       round(sum(pax) * 100.0 / nullif(avg(seat_capacity) * count(*), 0), 2) AS occupancy_pct
FROM airline_pax WHERE pax > 0 AND aircraft_type IS NOT NULL
GROUP BY 1, 2, 3
"""


def sector_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's share of all valid passengers on a sector and date."""
    return star.market_share(_valid(spark, folder)).select(
        "flight_date", "sector_code", "airline_code", "passengers", "sector_passengers", "share_pct")


SECTOR_MARKET_SHARE_SQL = """
WITH a AS (
  SELECT flight_date, sector_code, airline_code, sum(pax)::BIGINT AS passengers
  FROM airline_pax WHERE pax > 0 AND aircraft_type IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, round(passengers * 100.0 / sector_passengers, 2) AS share_pct FROM (
  SELECT *, (sum(passengers) OVER (PARTITION BY flight_date, sector_code))::BIGINT AS sector_passengers FROM a)
"""


def competitor_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """The daily performance fact of the competitor star schema."""
    return star.performance_fact(_valid(spark, folder)).select(
        "flight_date", "sector_code", "airline_code", "aircraft_type", "passengers", "flights", "seats",
        "sector_passengers")


COMPETITOR_STAR_BUILD_SQL = """
WITH a AS (
  SELECT flight_date, sector_code, airline_code, aircraft_type, sum(pax)::BIGINT AS passengers,
         count(*)::BIGINT AS flights, sum(seat_capacity)::BIGINT AS seats
  FROM airline_pax WHERE pax > 0 AND aircraft_type IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, (sum(passengers) OVER (PARTITION BY flight_date, sector_code))::BIGINT AS sector_passengers FROM a
"""


def publish_competitor_star(spark: SparkSession, folder: str, out: str) -> dict:
    """Run the medallion chain and write every layer under ``out``:
    raw copy (stamped), cleaned valid rows, airline / aircraft / sector / date dimensions and
    the fact.  Returns the written frames by name."""
    from tarmac.operators.lake import raw_snapshot
    from tarmac.sources.sinks import publish_all

    raw = raw_snapshot({"airline_pax": read(spark, folder, "airline_pax")})
    valid = star.valid_traffic(raw.drop("_source_table", "_ingested_at"))
    frames = {
        "raw_airline_pax": raw,
        "clean_airline_pax": valid,
        "dim_airline": star.airline_dim(valid),
        "dim_aircraft": star.aircraft_dim(valid),
        "dim_sector": star.sector_dim(valid),
        "dim_date": star.date_dim(valid),
        "fact_performance": star.performance_fact(valid),
    }
    publish_all(frames, out)
    return frames


def route_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    """Own-carrier route classification by share, volume and 30-day share trend."""
    return star.route_quadrant(_valid(spark, folder)).select(
        "sector_code", "origin", "destination", "share", "daily_pax", "share30", "share60", "quadrant",
        "trend_label", "route_cluster")


ROUTE_QUADRANT_SQL = """
WITH v AS (SELECT * FROM airline_pax WHERE pax > 0 AND aircraft_type IS NOT NULL),
d AS (SELECT max(flight_date) AS mx FROM v),
g AS (
  SELECT sector_code,
    sum(CASE WHEN airline_code = 'LM' THEN pax ELSE 0 END) AS own, sum(pax) AS al, count(DISTINCT flight_date) AS days,
    sum(CASE WHEN airline_code = 'LM' AND mx - flight_date BETWEEN 0 AND 29 THEN pax ELSE 0 END) AS own30,
    sum(CASE WHEN mx - flight_date BETWEEN 0 AND 29 THEN pax ELSE 0 END) AS all30,
    sum(CASE WHEN airline_code = 'LM' AND mx - flight_date BETWEEN 30 AND 59 THEN pax ELSE 0 END) AS own60,
    sum(CASE WHEN mx - flight_date BETWEEN 30 AND 59 THEN pax ELSE 0 END) AS all60
  FROM v, d GROUP BY sector_code),
r AS (
  SELECT sector_code, split_part(sector_code, '-', 1) AS origin, split_part(sector_code, '-', 2) AS destination,
    coalesce(own * 1.0 / nullif(al, 0), 0) AS share, coalesce(al * 1.0 / nullif(days, 0), 0) AS daily_pax,
    coalesce(own30 * 1.0 / nullif(all30, 0), 0) AS share30, coalesce(own60 * 1.0 / nullif(all60, 0), 0) AS share60
  FROM g)
SELECT *,
  CASE WHEN share >= 0.43 AND daily_pax >= 1000 THEN 'Defend' WHEN share >= 0.43 THEN 'Niche Routes'
       WHEN daily_pax >= 1000 THEN 'Attack Opportunity' ELSE 'Reconsider' END AS quadrant,
  CASE WHEN share30 >= share60 THEN 'Gaining Share' ELSE 'Losing Share' END AS trend_label,
  CASE WHEN sector_code LIKE '%HLM%' THEN 'HLM Hub' WHEN sector_code LIKE '%TSK%' THEN 'TSK Hub' ELSE 'Other' END AS route_cluster
FROM r
"""
