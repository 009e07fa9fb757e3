"""Daily sales forecasts: each series' level, times what its weekday and the event calendar add.

The effects of weekdays and events are learned from the sales of all series together, so series with few
sales get them too."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.frames import with_scalar

#: Expected sales that an effect needs before it counts half; days without sales pull it to none.
PRIOR = 100.0


def days_between(spark: SparkSession, first: dt.date, last: dt.date, status: DataFrame) -> DataFrame:
    """The days from ``first`` to ``last`` with weekday and event status (``cal_date``, ``status``)."""
    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("sale_date"))
    return days.join(status.select(F.col("cal_date").alias("sale_date"), "status"), "sale_date", "left").select(
        "sale_date", F.dayofweek("sale_date").alias("weekday"), F.coalesce("status", F.lit("NoEvent")).alias("status"))


def forecast_sales(sales: DataFrame, status: DataFrame, history: tuple[dt.date, dt.date], ahead: tuple[dt.date, dt.date], series, window: int) -> DataFrame:
    """Expected sales per day of ``ahead`` for every series that sold in ``history``.

    ``sales`` has the ``series`` columns, ``sale_date`` and ``sales``; days without a row had none.  The
    level is the mean of the last ``window`` days; series without sales in them have level zero."""
    spark, (first, last) = sales.sparkSession, history
    past = sales.filter(F.col("sale_date").between(F.lit(first), F.lit(last)))
    totals = past.groupBy("sale_date").agg(F.sum("sales").alias("total"))
    days = days_between(spark, first, last, status).join(totals, "sale_date", "left").na.fill(0, ["total"])
    days = with_scalar(days, days, F.avg("total"), "expected")

    def effect(days_used=F.lit(True)):
        return (F.sum(F.when(days_used, F.col("total")).otherwise(0)) + PRIOR) / (F.sum(F.when(days_used, F.col("expected")).otherwise(0)) + PRIOR)
    weekdays = days.groupBy("weekday").agg(effect(F.col("status") == "NoEvent").alias("by_weekday"))  # events would blur them
    events = days.join(weekdays, "weekday").withColumn("expected", F.col("expected") * F.col("by_weekday")).groupBy("status").agg(effect().alias("by_status"))
    coming = days_between(spark, *ahead, status).join(weekdays, "weekday", "left").join(events, "status", "left").select(
        "sale_date", (F.coalesce("by_weekday", F.lit(1.0)) * F.coalesce("by_status", F.lit(1.0))).alias("_effect"))
    start = max(first, last - dt.timedelta(days=window - 1))
    recent = F.sum(F.when(F.col("sale_date") >= F.lit(start), F.col("sales")).otherwise(0))
    levels = past.groupBy(*series).agg((recent / F.lit((last - start).days + 1)).alias("_level"))
    dated = levels.withColumn("sale_date", F.explode(F.sequence(F.lit(ahead[0]), F.lit(ahead[1]))))
    return dated.join(F.broadcast(coming), "sale_date").select(*series, "sale_date", (F.col("_level") * F.col("_effect")).alias("forecast"))


def with_true_sales(forecast: DataFrame, sales: DataFrame, series) -> DataFrame:
    """Adds the day's true ``sales``, zero where there are none."""
    return forecast.join(sales, [*series, "sale_date"], "left").na.fill(0, ["sales"])


def backtest(sales: DataFrame, status: DataFrame, history: tuple[dt.date, dt.date], series, windows, held_out: int = 30) -> list[tuple[int, float]]:
    """The sum of squared errors on the last ``held_out`` days of ``history``, forecast from those
    before them, for each number of days that the level may cover."""
    first, last = history
    cut = last - dt.timedelta(days=held_out)
    errors = []
    for window in windows:
        tried = with_true_sales(forecast_sales(sales, status, (first, cut), (cut + dt.timedelta(days=1), last), series, window), sales, series)
        errors.append((window, tried.agg(F.coalesce(F.sum((F.col("forecast") - F.col("sales")) ** 2), F.lit(0.0))).first()[0]))
    return errors
