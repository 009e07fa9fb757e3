"""Competitor market traffic: valid rows, per-airline summaries, market share, the star
schema (dimensions + daily fact) and the route quadrant classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import safe_ratio
from tarmac.functions.frames import with_scalar


def valid_traffic(pax: DataFrame) -> DataFrame:
    """Market rows that count: some passengers and a known aircraft type."""
    return pax.filter((F.col("pax") > 0) & F.col("aircraft_type").isNotNull())


def airline_sector_summary(valid: DataFrame) -> DataFrame:
    """Per date x sector x airline: passengers, flights (rows) and seat occupancy %."""
    g = valid.groupBy("flight_date", "sector_code", "airline_code").agg(
        F.max("airline_name").alias("airline_name"),
        F.sum("pax").cast("bigint").alias("passengers"),
        F.count(F.lit(1)).alias("flights"),
        F.avg("seat_capacity").alias("_avg_seats"),
    )
    occ = F.round(F.try_divide(F.col("passengers") * 100.0,
                               F.nullif(F.col("_avg_seats") * F.col("flights"), F.lit(0.0))), 2)
    return g.withColumn("occupancy_pct", occ).drop("_avg_seats")


def market_share(valid: DataFrame) -> DataFrame:
    """Each airline's share of the passengers of a date and sector.

    The sector total is a window over the already aggregated airline rows (a handful per
    date and sector), so no second aggregation and no join are needed.
    """
    g = valid.groupBy("flight_date", "sector_code", "airline_code").agg(
        F.sum("pax").cast("bigint").alias("passengers"))
    w = Window.partitionBy("flight_date", "sector_code")
    g = g.withColumn("sector_passengers", F.sum("passengers").over(w).cast("bigint"))
    return g.withColumn("share_pct", safe_ratio(F.col("passengers") * 100.0, "sector_passengers", 2))


def performance_fact(valid: DataFrame) -> DataFrame:
    """Daily fact per date x sector x airline x aircraft type, with the sector's total."""
    g = valid.groupBy("flight_date", "sector_code", "airline_code", "aircraft_type").agg(
        F.sum("pax").cast("bigint").alias("passengers"),
        F.count(F.lit(1)).alias("flights"),
        F.sum("seat_capacity").cast("bigint").alias("seats"),
    )
    w = Window.partitionBy("flight_date", "sector_code")
    return g.withColumn("sector_passengers", F.sum("passengers").over(w).cast("bigint"))


def airline_dim(valid: DataFrame) -> DataFrame:
    return valid.groupBy("airline_code").agg(F.max("airline_name").alias("airline_name"))


def aircraft_dim(valid: DataFrame) -> DataFrame:
    return valid.groupBy("aircraft_type").agg(F.max("seat_capacity").alias("seat_capacity"))


def sector_dim(valid: DataFrame) -> DataFrame:
    return (valid.select("sector_code").distinct()
            .withColumn("origin", F.substring_index("sector_code", "-", 1))
            .withColumn("destination", F.substring_index("sector_code", "-", -1)))


def date_dim(df: DataFrame, col: str = "flight_date") -> DataFrame:
    """Distinct dates with year, month, quarter, day, month name, day of week (1 = Sunday)
    and day name."""
    d = df.select(F.col(col).alias("date")).distinct()
    return d.select(
        "date",
        F.year("date").alias("year"), F.month("date").alias("month"), F.quarter("date").alias("quarter"),
        F.dayofmonth("date").alias("day"), F.date_format("date", "MMMM").alias("month_name"),
        F.dayofweek("date").alias("day_of_week"), F.date_format("date", "EEEE").alias("day_name"))


def route_quadrant(valid: DataFrame, focus: str = "LM", share_cut: float = 0.43, volume_cut: float = 1000.0,
                   window_days: int = 30, hubs=(("HLM", "HLM Hub"), ("TSK", "TSK Hub"))) -> DataFrame:
    """Classify each sector for the focus carrier by share and daily volume, with the share
    trend of the last ``window_days`` days against the ``window_days`` before them.

    The latest date is a one-row aggregate attached to every row (``with_scalar``), not a
    value fetched to the driver.
    """
    valid = with_scalar(valid, valid, F.max("flight_date"), "_last")
    age = F.datediff(F.col("_last"), F.col("flight_date"))
    is_focus = F.col("airline_code") == focus
    in30 = (age >= 0) & (age < window_days)
    in60 = (age >= window_days) & (age < 2 * window_days)
    pax = F.col("pax").cast("bigint")
    g = valid.groupBy("sector_code").agg(
        F.sum(F.when(is_focus, pax).otherwise(0)).alias("_own"),
        F.sum(pax).alias("_all"),
        F.countDistinct("flight_date").alias("_days"),
        F.sum(F.when(is_focus & in30, pax).otherwise(0)).alias("_own30"),
        F.sum(F.when(in30, pax).otherwise(0)).alias("_all30"),
        F.sum(F.when(is_focus & in60, pax).otherwise(0)).alias("_own60"),
        F.sum(F.when(in60, pax).otherwise(0)).alias("_all60"),
    )

    def ratio0(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.nullif(F.col(b).cast("double"), F.lit(0.0))),
                          F.lit(0.0))

    g = g.select(
        "sector_code",
        F.substring_index("sector_code", "-", 1).alias("origin"),
        F.substring_index("sector_code", "-", -1).alias("destination"),
        ratio0("_own", "_all").alias("share"),
        ratio0("_all", "_days").alias("daily_pax"),
        ratio0("_own30", "_all30").alias("share30"),
        ratio0("_own60", "_all60").alias("share60"),
    )
    quadrant = (F.when((F.col("share") >= share_cut) & (F.col("daily_pax") >= volume_cut), "Defend")
                .when(F.col("share") >= share_cut, "Niche Routes")
                .when(F.col("daily_pax") >= volume_cut, "Attack Opportunity")
                .otherwise("Reconsider"))
    trend = F.when(F.col("share30") >= F.col("share60"), "Gaining Share").otherwise("Losing Share")
    cluster = F.lit("Other")
    for code, label in reversed(hubs):
        cluster = F.when(F.col("sector_code").contains(code), label).otherwise(cluster)
    return g.withColumn("quadrant", quadrant).withColumn("trend_label", trend).withColumn("route_cluster", cluster)
