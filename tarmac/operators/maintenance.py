"""Maintenance and fuel checks over flown legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.frames import join_on_keys


def fix_keyed_pax(c) -> F.Column:
    """Undo keying errors: >= 1000 was typed 100x too high, 100..999 10x (rounded)."""
    v = F.col(c)
    return (F.when(v >= 1000, F.round(v / 100.0)).when(v >= 100, F.round(v / 10.0)).otherwise(v)).cast("bigint")


def passenger_totals(live: DataFrame) -> DataFrame:
    return live.groupBy("flight_date", "sector_pair").agg(
        F.sum(fix_keyed_pax("pax_adult")).alias("total_adult"), F.sum(fix_keyed_pax("pax_child")).alias("total_child"),
        F.count(F.lit(1)).alias("flights"))


def fuel_continuity(live: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Previous arrival fuel plus uplift against departure fuel, per aircraft in time order.

    The window runs per aircraft; its size is bounded by how often one airframe can fly
    (a few legs a day), not by the size of the fleet's data.
    """
    w = Window.partitionBy("aircraft_reg").orderBy("chocks_off", "id")
    d = live.withColumn("prev_arrival", F.lag("fuel_on_arrival").over(w))
    d = d.withColumn("expected_departure", F.col("prev_arrival") + F.col("fuel_added"))
    d = d.withColumn("difference", F.col("fuel_on_departure") - F.col("expected_departure"))
    cont = (F.when(F.col("prev_arrival").isNull(), "First").when(F.abs("difference") <= tolerance, "Yes")
            .otherwise("No"))
    return d.withColumn("continuous", cont)


def fuel_anomaly_rate(live: DataFrame) -> DataFrame:
    g = live.groupBy(F.year("flight_date").alias("year")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count(F.when(F.col("fuel_consumption") <= 0, 1)).alias("non_positive"))
    return g.withColumn("non_positive_pct", F.round(F.col("non_positive") * 100.0 / F.col("legs"), 2))


def inspection_status(timed_legs: DataFrame, orders: DataFrame, soon: float = 0.1) -> DataFrame:
    """When each scheduled inspection of an aircraft is due, in flight hours, cycles and days.

    An inspection is a scheduled order's text.  Its ``frequency`` is the median use between two
    completions on aircraft of the same model (null if none was ever repeated).  ``done_value`` and
    ``current_value`` are the aircraft's counters at the last completion and now; the last
    ``soon`` share of the interval is 'Due Soon'.

    Counters run over daily totals, so an aircraft's window is bounded by its days in service."""
    keys = ["aircraft_reg", "inspection", "unit"]
    done = orders.filter("job_type = 'scheduled' and completed_at is not null and work_order_text is not null and aircraft_reg is not null").select(
        "aircraft_reg", F.col("work_order_text").alias("inspection"), F.to_date("completed_at").alias("day")).distinct()
    models = orders.filter("aircraft_reg is not null").groupBy("aircraft_reg").agg(F.max("model_name").alias("model_name"))
    used = timed_legs.select("aircraft_reg", F.col("flight_date").alias("day"), F.coalesce("air_min", F.lit(0)).alias("minutes"),
                             F.coalesce("landings", F.lit(0)).alias("cycles"))
    used = used.unionByName(done.select("aircraft_reg", "day", F.lit(0).alias("minutes"), F.lit(0).alias("cycles")))
    daily = used.filter("aircraft_reg is not null and day is not null").groupBy("aircraft_reg", "day").agg(
        F.round(F.sum("minutes")).cast("bigint").alias("minutes"), F.sum("cycles").alias("cycles"))
    so_far = Window.partitionBy("aircraft_reg").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counters = daily.select("aircraft_reg", "day", F.array(*[
        F.struct(F.lit(unit).alias("unit"), value.cast("double").alias("value")) for unit, value in (
            ("Hours", F.sum("minutes").over(so_far) / 60), ("Cycles", F.sum("cycles").over(so_far)), ("Days", F.unix_date("day")))]).alias("c"))
    counters = counters.select("aircraft_reg", "day", F.inline("c"))
    now = counters.groupBy("aircraft_reg", "unit").agg(F.max("value").alias("current_value"))
    readings = done.join(counters, ["aircraft_reg", "day"]).join(models, "aircraft_reg")
    readings = readings.withColumn("since", F.col("value") - F.lag("value").over(Window.partitionBy(*keys).orderBy("day")))
    frequency = readings.groupBy("model_name", "inspection", "unit").agg(F.median("since").alias("frequency"))
    last = readings.groupBy("model_name", *keys).agg(F.max("day").alias("done_on"), F.max("value").alias("done_value"))
    rows = join_on_keys(last, frequency, ["model_name", "inspection", "unit"]).join(now, ["aircraft_reg", "unit"])
    rows = rows.withColumn("due_value", F.col("done_value") + F.col("frequency")).withColumn("remaining", F.col("due_value") - F.col("current_value"))
    return rows.withColumn("status", F.when(F.col("frequency").isNull(), "No Interval").when(F.col("remaining") < 0, "Overdue")
                           .when(F.col("remaining") <= soon * F.col("frequency"), "Due Soon").otherwise("OK"))


def station_sector_bridge(legs: DataFrame, details: DataFrame) -> DataFrame:
    """Map the operations system's sectors to the commerce system's sector codes.

    Stations are derived from both systems' 'AAA-BBB' pairs; each operations sector gets a
    numeric id (hash of its pair), origin and destination stations, the commerce code in
    the same direction when sold, and the reverse-direction code.
    """
    ops = legs.select("sector_pair").distinct()
    com = details.select(F.upper(F.trim("sector_pair")).alias("commerce_code")).distinct()
    o = ops.select(F.xxhash64("sector_pair").alias("ops_sector_id"), "sector_pair",
                   F.substring_index("sector_pair", "-", 1).alias("from_station"),
                   F.substring_index("sector_pair", "-", -1).alias("to_station"))
    o = o.withColumn("_code", F.concat_ws("-", "from_station", "to_station")) \
         .withColumn("_rev", F.concat_ws("-", "to_station", "from_station"))
    j = o.join(com, o._code == com.commerce_code, "left")
    rev = com.select(F.col("commerce_code").alias("reverse_code"))
    j = j.join(rev, j._rev == rev.reverse_code, "left")
    return j.select("ops_sector_id", "sector_pair", "from_station", "to_station", "commerce_code", "reverse_code")
