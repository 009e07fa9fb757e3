"""Calendar and demand operators: day calendar, event status from neighbouring days,
festival windows, rolling sector demand and the demand-enriched sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` with quarter, week, month, day, short day
    name and day of week."""
    d = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return d.select("date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                    F.weekofyear("date").alias("week"), F.month("date").alias("month"),
                    F.dayofmonth("date").alias("day"), F.date_format("date", "E").alias("day_name"),
                    F.dayofweek("date").alias("day_of_week"))


def event_days(cal: DataFrame, minor=("Local Fair",)) -> DataFrame:
    """One row per calendar day: holiday flag (max over the day's rows) and the day's event
    name (alphabetically first among names that are not minor), null when none."""
    valid = F.col("event_name").isNotNull() & ~F.col("event_name").isin(*minor)
    return cal.groupBy("cal_date").agg(F.max("is_public_holiday").alias("is_public_holiday"),
                                       F.min(F.when(valid, F.col("event_name"))).alias("_event"),
                                       F.max("lunar_day").alias("lunar_day"))


def event_status(cal: DataFrame, reach: int = 2, minor=("Local Fair",)) -> DataFrame:
    """MajorEvent on event days, EventComing when an event lies within the next ``reach``
    days, PostEvent within the previous ``reach`` days, else NoEvent.

    Each event day emits its name to the ``reach`` days before and after it (a generator),
    and each day keeps the nearest; every step is keyed by date, so nothing runs in a
    single global window.
    """
    days = event_days(cal, minor)
    ev = days.filter(F.col("_event").isNotNull())
    offsets = [(k, "coming", -k) for k in range(1, reach + 1)] + [(k, "post", k) for k in range(1, reach + 1)]
    sig = ev.select(F.explode(F.array(*[
        F.struct(F.date_add("cal_date", off).alias("d"), F.lit(dist).alias("dist"), F.lit(kind).alias("kind"),
                 F.col("_event").alias("name"))
        for dist, kind, off in offsets])).alias("s")).select("s.*")
    near = sig.groupBy("d").agg(
        F.min_by("name", F.when(F.col("kind") == "coming", F.struct("dist", "name"))).alias("_coming"),
        F.min_by("name", F.when(F.col("kind") == "post", F.struct("dist", "name"))).alias("_post"))
    j = days.join(near, days.cal_date == near.d, "left")
    status = (F.when(F.col("_event").isNotNull(), "MajorEvent").when(F.col("_coming").isNotNull(), "EventComing")
              .when(F.col("_post").isNotNull(), "PostEvent").otherwise("NoEvent"))
    name = F.coalesce("_event", "_coming", "_post")
    return j.select("cal_date", status.alias("status"), name.alias("event_name"), "is_public_holiday", "lunar_day")


# Festival windows: (festival, days before, days after) around each festival day.
FESTIVAL_WINDOWS = (("Harvest Moon Fest", 10, 5), ("Lantern Night", 7, 10))


def festival_windows(cal: DataFrame, windows=FESTIVAL_WINDOWS) -> DataFrame:
    """Spread festival labels over windows around each festival day and rank the labelled
    days within festival and year; days outside every window take their event status.

    A day inside several windows takes the earlier-listed festival.  ``window_rank`` is the
    dense rank of the day inside its festival x year (1 = first labelled day).
    """
    days = event_days(cal)
    status = event_status(cal).select("cal_date", "status")
    spans = []
    for prio, (name, before, after) in enumerate(windows):
        f = cal.filter(F.col("event_name") == name).select("cal_date").distinct()
        spans.append(f.select(F.explode(F.sequence(F.date_sub("cal_date", before), F.date_add("cal_date", after)))
                              .alias("d"), F.lit(prio).alias("prio"), F.lit(name).alias("festival"),
                              F.col("cal_date").alias("festival_day")))
    from tarmac.functions.frames import union_all
    sp = union_all(spans)
    best = sp.groupBy("d").agg(F.min_by(F.struct("festival", "festival_day"),
                                        F.struct("prio", F.abs(F.datediff("d", "festival_day")))).alias("b"))
    best = best.select("d", "b.festival", "b.festival_day")
    j = days.join(best, days.cal_date == best.d, "left").join(status, "cal_date", "left")
    w = Window.partitionBy("festival", F.year("festival_day")).orderBy("cal_date")
    j = j.withColumn("window_rank", F.when(F.col("festival").isNotNull(), F.dense_rank().over(w)))
    label = F.when(F.col("festival").isNotNull(),
                   F.concat(F.col("festival"), F.lit(" "), F.col("window_rank").cast("string"))).otherwise(
        F.col("status"))
    return j.select("cal_date", "festival", F.datediff("cal_date", "festival_day").alias("days_from_festival"),
                    "window_rank", "status", F.coalesce(label, F.lit("NoEvent")).alias("event_label"),
                    "lunar_day", "is_public_holiday")


def rolling_demand(signals: DataFrame, key: str = "sector", ts: str = "signal_minute", seconds: int = 900) -> DataFrame:
    """Signals per key and minute, and the signals of the preceding ``seconds`` (inclusive).

    Rows are first reduced to key x minute.  The range window then runs per key and day,
    not per key: each day's last ``seconds`` are copied into the next day's partition as
    look-back rows (counted, never emitted), so every window sees exactly the rows it
    needs while a busy key's history is spread over one task per day.
    """
    g = signals.groupBy(key, ts).agg(F.count(F.lit(1)).alias("signals_at"))
    width = max(86_400, seconds)
    sec = F.unix_seconds(F.col(ts))
    day = F.floor(sec / width)
    own = g.withColumn("_day", day).withColumn("_own", F.lit(True))
    halo = (g.filter(sec - F.floor(sec / width) * width >= width - seconds)
            .withColumn("_day", day + 1).withColumn("_own", F.lit(False)))
    w = Window.partitionBy(key, "_day").orderBy(sec).rangeBetween(-seconds, 0)
    u = own.unionByName(halo).withColumn("demand_15m", F.sum("signals_at").over(w).cast("bigint"))
    return u.filter(F.col("_own")).drop("_day", "_own")


def detail_signals(details: DataFrame) -> DataFrame:
    return details.dropDuplicates(["id"]).select(
        F.col("sector_pair").alias("sector"), F.date_trunc("minute", "created_at").alias("signal_minute"))


def sales_with_demand(tickets: DataFrame, bookings: DataFrame, demand: DataFrame, status: DataFrame) -> DataFrame:
    """Ticket sales with the sector demand at booking minute and the event status of the
    booking and flight dates.  The status table has one row per calendar day (bounded),
    so it is broadcast."""
    t = tickets.dropDuplicates(["id"]).select("id", "flight_booking_id", "sector", "netfare", "tax", "flight_date")
    b = bookings.select(F.col("id").alias("_bid"), "created_at", "noofpax")
    j = t.join(b, F.col("flight_booking_id") == F.col("_bid"), "inner")
    j = j.withColumn("minute", F.date_trunc("minute", "created_at"))
    d = demand.select(F.col("sector").alias("_ds"), F.col("signal_minute").alias("_dm"), "demand_15m")
    j = j.join(d, (F.col("sector") == F.col("_ds")) & (F.col("minute") == F.col("_dm")), "left")
    dem = F.coalesce("demand_15m", F.lit(0)) + F.when(F.col("noofpax") > 1, F.col("noofpax") - 1).otherwise(0)
    st = status.select("cal_date", "status")
    bs = F.broadcast(st.select(F.col("cal_date").alias("_bd"), F.col("status").alias("booking_status")))
    fs = F.broadcast(st.select(F.col("cal_date").alias("_fd"), F.col("status").alias("flight_status")))
    fdate = F.try_to_date(F.col("flight_date"), "dd-MMM-yyyy")
    j = j.join(bs, F.to_date("created_at") == F.col("_bd"), "left").join(fs, fdate == F.col("_fd"), "left")
    return j.select("id", "sector", "minute", dem.cast("bigint").alias("demand"), F.col("netfare").alias("gross"),
                    (F.col("netfare") - F.col("tax")).alias("pre_tax"), "booking_status", "flight_status")
