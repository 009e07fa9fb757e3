"""Sales forecasts: planted effects are found, the future isn't used, and errors stay near those of plain means."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tarmac.operators import forecast
from tarmac.plans.calendar_demand import sector_sales_forecast

HISTORY, AHEAD = (dt.date(2024, 1, 1), dt.date(2024, 6, 30)), (dt.date(2024, 7, 1), dt.date(2024, 7, 14))


def made_up_sales(spark, later: int):
    """Two series that sell double on Saturdays and triple on events (each 10th of a month); a third
    starts after the history, when all sell ``later``."""
    rows, day = [], HISTORY[0]
    while day <= AHEAD[1]:
        times = (2 if day.weekday() == 5 else 1) * (3 if day.day == 10 else 1)
        known = day <= HISTORY[1]
        rows += [(s, day, level * times if known else later) for s, level in (("big", 100), ("small", 10))] + ([] if known else [("new", day, later)])
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "series string, sale_date date, sales long")


def test_effects_are_learned_from_the_history_alone(spark):
    status = spark.createDataFrame([(dt.date(2024, m, 10), "MajorEvent") for m in range(1, 8)], "cal_date date, status string")
    got = [{(r["series"], r["sale_date"].day): r["forecast"] for r in forecast.forecast_sales(
        made_up_sales(spark, later), status, HISTORY, AHEAD, ["series"], 400).collect()} for later in (0, 999)]
    assert got[0] == got[1] and len(got[0]) == 28  # "new" has no rows
    plain, saturday, event = (got[0]["big", d] for d in (2, 6, 10))
    assert 1.7 < saturday / plain < 2.1 and 2.4 < event / plain < 3.2
    assert got[0]["small", 6] == pytest.approx(saturday / 10)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_errors_stay_near_those_of_plain_means(spark, folder):
    path = data_dir(folder)
    rows = sector_sales_forecast(spark, path).cache()
    assert rows.filter("forecast is null or forecast < 0 or sales is null").count() == 0
    t, b = (spark.read.parquet(f"{path}/{n}.parquet") for n in ("tickets", "bookings"))
    past = (t.dropDuplicates(["id"]).join(b.select(F.col("id").alias("flight_booking_id"), F.col("created_at").alias("sold"), "type"), "flight_booking_id")
            .filter("sold >= '2023-01-01' and sold < '2024-12-01'")
            .groupBy("sector", F.when(F.lower("type") == "web", "Web").otherwise("Mobile").alias("device")).agg((F.count(F.lit(1)) / 700).alias("mean")))
    assert rows.count() == rows.select("sector", "device", "sale_date").distinct().count() == 31 * past.count()
    mine, plain = rows.join(past, ["sector", "device"]).agg(
        F.sum((F.col("forecast") - F.col("sales")) ** 2), F.sum((F.col("mean") - F.col("sales")) ** 2)).first()
    assert mine <= 1.1 * plain
