"""Flight operations: live legs, block times, flight totals and keys, current programme,
plan versus flown, delays, crew conflicts with leave, leave days and training renewal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import keyed_hash, minutes_between, quoted_clock_seconds
from tarmac.functions.frames import latest_by, snake_case, with_scalar

CREW_ROLES = ("Captain", "First Officer")  # positions 1 and 2 of a roster; the rest are cabin crew


def live_legs(legs: DataFrame) -> DataFrame:
    """Legs that were not soft-deleted, without the deletion columns, names in snake case."""
    live = legs.filter(F.col("deleted_at").isNull() & (F.lower(F.trim("is_deleted")) != "true"))
    return snake_case(live.drop("is_deleted", "deleted_at"))


def block_times(legs: DataFrame) -> DataFrame:
    """Block, airborne, taxi-out and taxi-in minutes."""
    return (legs.withColumn("block_min", minutes_between("chocks_on", "chocks_off"))
            .withColumn("air_min", minutes_between("touch_down", "take_off"))
            .withColumn("taxi_out_min", minutes_between("take_off", "chocks_off"))
            .withColumn("taxi_in_min", minutes_between("chocks_on", "touch_down")))


def flight_key(number="flight_number", pair="sector_pair", date="flight_date") -> F.Column:
    """Stable flight key: SHA-256 of flight number, sector pair and date (yyyy-MM-dd)."""
    return keyed_hash(F.col(number), F.col(pair), F.date_format(F.col(date), "yyyy-MM-dd"))


def flight_totals(timed_legs: DataFrame) -> DataFrame:
    """Legs, block and airborne minutes per flight number x sector x date, with the key."""
    g = timed_legs.groupBy("flight_number", "sector_pair", "flight_date").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("block_min").alias("block_min"), F.sum("air_min").alias("air_min"))
    return g.withColumn("flight_key", flight_key())


def current_items(items: DataFrame) -> DataFrame:
    """Latest delivered version of every programme item id."""
    return latest_by(items, "id", "updated_at")


def programme_current(items: DataFrame) -> DataFrame:
    """Current programmed items with parsed clocks, planned minutes and the status and
    actual departure of their current operations-control item (largest id if several)."""
    cur = current_items(items)
    prog = cur.filter(F.col("item_type") == "programmed")
    occ = cur.filter(F.col("item_type") == "occ").groupBy("parent_id").agg(
        F.max_by(F.struct("status", "atd"), "id").alias("_o"))
    occ = occ.select(F.col("parent_id").alias("_pid"), F.col("_o.status").alias("occ_status"),
                     quoted_clock_seconds("_o.atd").alias("occ_atd_sec"))
    p = (prog.withColumn("etd_sec", quoted_clock_seconds("etd")).withColumn("eta_sec", quoted_clock_seconds("eta")))
    dur = (F.col("eta_sec") - F.col("etd_sec")) / 60.0
    p = p.withColumn("planned_min", F.when(dur < 0, dur + 1440).otherwise(dur))
    return p.join(occ, p.id == occ._pid, "left").drop("_pid")


def plan_vs_flown(live: DataFrame, programmed: DataFrame) -> DataFrame:
    """Flew / AddOn / Cancelled-Merged / DataYetToBeUpdated per flight key."""
    keys = ["flight_number", "sector_pair", "flight_date"]
    flown = live.select(*keys).distinct().withColumn("_flown", F.lit(True))
    planned = programmed.select("flight_number", "sector_pair", F.col("programme_date").alias("flight_date")) \
        .distinct().withColumn("_planned", F.lit(True))
    j = with_scalar(flown.join(planned, keys, "full_outer"), live, F.max("flight_date"), "_last")
    st = (F.when(F.col("_flown") & F.col("_planned"), "Flew").when(F.col("_flown"), "AddOn")
          .when(F.col("flight_date") <= F.col("_last"), "Cancelled-Merged").otherwise("DataYetToBeUpdated"))
    return j.select(*keys, st.alias("status"))


def delay_report(live: DataFrame, programmed: DataFrame, window_min: int = 30) -> DataFrame:
    """Pair same-day repeats of a flight by order (programme by etd, legs by take-off) and
    measure departure and arrival delay in whole minutes."""
    keys = ["flight_number", "sector_pair", "flight_date"]
    p = programmed.withColumn("flight_date", F.col("programme_date"))
    p = p.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy("etd_sec", "id")))
    l = live.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy("take_off", "id")))
    p = p.select(*keys, "_rn", F.col("id").alias("programme_item_id"), "etd_sec", "eta_sec")
    l = l.select(*keys, "_rn", F.col("id").alias("leg_id"), "take_off", "touch_down")
    j = l.join(p, [*keys, "_rn"], "inner")
    day = F.unix_seconds(F.col("flight_date").cast("timestamp"))

    def trunc_min(sec):
        return F.floor(sec / 60)

    dep = trunc_min(F.unix_seconds("take_off")) - trunc_min(day + F.col("etd_sec"))
    arr = trunc_min(F.unix_seconds("touch_down")) - trunc_min(day + F.col("eta_sec"))
    j = j.withColumn("dep_diff", dep.cast("int")).withColumn("arr_diff", arr.cast("int"))
    d = F.col("dep_diff")
    status = (F.when(F.abs(d) <= window_min, "WithIn3oMinutesWindow").when(d > window_min, "Delay")
              .when(d < -window_min, "Early").otherwise("Unknown"))
    a = F.abs(d)
    band = (F.when(a.between(31, 40), "30-40").when(a.between(41, 50), "40-50").when(a.between(51, 60), "50-60")
            .when(a > 60, "Above60").otherwise("NotDelay"))
    return j.withColumn("dep_status", status).withColumn("delay_range", band)


def rostered_crew(programmed: DataFrame) -> DataFrame:
    """One row per programmed item x rostered employee with the role of the first position."""
    c = programmed.filter(F.col("crew_ids").isNotNull()).select(
        F.col("id").alias("programme_item_id"), "programme_date", "flight_number", "sector_pair", "aircraft_reg",
        F.posexplode("crew_ids").alias("_pos", "employee_id"))
    c = c.groupBy("programme_item_id", "programme_date", "flight_number", "sector_pair", "aircraft_reg",
                  "employee_id").agg(
        F.min("_pos").alias("_pos"))
    role = F.when(F.col("_pos") == 0, CREW_ROLES[0]).when(F.col("_pos") == 1, CREW_ROLES[1]).otherwise("Cabin Crew")
    return c.withColumn("role", role).drop("_pos")


def leave_days(leaves: DataFrame) -> DataFrame:
    """One row per day of each leave (start <= end), tagged Personal or Professional."""
    ok = leaves.filter(F.col("start_date") <= F.col("end_date"))
    d = ok.withColumn("leave_date", F.explode(F.sequence("start_date", "end_date")))
    cat = F.when(F.lower("absence_type").contains("leave"), "Personal").otherwise("Professional")
    return d.withColumn("absence_category", cat)


def leave_conflicts(leaves: DataFrame, crew: DataFrame) -> DataFrame:
    """Crew rostered on a programmed flight dated inside their own leave.

    The interval condition start <= date <= end becomes an equi join on (employee, day)
    against the expanded leave days, so only real matches are produced; no employee's
    leaves are paired with all of their flights.
    """
    d = leave_days(leaves).select("leave_id", "employee_id", "absence_type", F.col("leave_date").alias("programme_date"))
    return d.join(crew, ["employee_id", "programme_date"], "inner")


def overlapping(left: DataFrame, right: DataFrame, key: str, days: int = 32) -> DataFrame:
    """Pairs of rows of one ``key`` whose intervals (``start_date`` to ``end_date``, both included) share a day.

    Each interval goes to the spans of ``days`` days that it touches, and rows meet by key and span:
    no row per day, and no key's rows all paired.  A pair is taken in the span in which the later of
    both starts.  Intervals that end before they start overlap nothing."""
    span = lambda d: F.floor(F.unix_date(d) / days)
    binned = lambda df, name: (df.filter("start_date <= end_date").withColumn("_span", F.explode(F.sequence(span("start_date"), span("end_date")))).alias(name))
    later = F.greatest("l.start_date", "r.start_date")
    return binned(left, "l").join(binned(right, "r"), [key, "_span"]).filter(
        (later <= F.least("l.end_date", "r.end_date")) & (span(later) == F.col("_span")))


def leave_assignment(leaves: DataFrame, crew: DataFrame) -> DataFrame:
    """``leaves`` with ``assignment``: what each overlaps among the employee's programmed flights
    ('Programmed') and roster duties ('Roster': absences that the roster has and this one is not from),
    'Both' or 'Not Assigned'."""
    flights = crew.select("employee_id", F.col("programme_date").alias("start_date"), F.col("programme_date").alias("end_date"), F.lit(False).alias("duty")).distinct()
    duties = leaves.filter("source = 'roster'").select("employee_id", "start_date", "end_date", F.lit(True).alias("duty")).distinct()
    met = (overlapping(leaves.select("leave_id", "employee_id", "start_date", "end_date", "source"), flights.unionByName(duties), "employee_id")
           .filter(~F.col("duty") | (F.col("source") != "roster"))
           .groupBy("leave_id").agg(F.bool_or("duty").alias("_roster"), F.bool_or(~F.col("duty")).alias("_flight")))
    tag = (F.when(F.col("_flight") & F.col("_roster"), "Both").when(F.col("_roster"), "Roster")
           .when(F.col("_flight"), "Programmed").otherwise("Not Assigned"))
    return leaves.join(met, "leave_id", "left").withColumn("assignment", tag).drop("_roster", "_flight")


def conflict_summary(conflicts: DataFrame) -> DataFrame:
    return conflicts.groupBy("employee_id").agg(
        F.countDistinct("programme_date").alias("conflict_days"), F.max("programme_date").alias("last_conflict"),
        F.array_join(F.sort_array(F.collect_set("absence_type")), ", ").alias("reasons"))


def absent_combinations(leaves: DataFrame) -> DataFrame:
    """Per employee, the absence types never taken.  The list of all types is a one-row
    aggregate (bounded by the number of distinct types) compared with each employee's own
    set: no employee x type cross product is built."""
    g = leaves.groupBy("employee_id").agg(F.collect_set("absence_type").alias("_taken"))
    g = with_scalar(g, leaves, F.sort_array(F.collect_set("absence_type")), "_all")
    g = g.withColumn("_missing", F.sort_array(F.array_except(F.col("_all"), F.col("_taken"))))
    return g.filter(F.size("_missing") > 0).select(
        "employee_id", F.size("_missing").cast("bigint").alias("missing_count"),
        F.array_join("_missing", ", ").alias("missing_types"))


def trainings_and_leaves(leaves: DataFrame, training_type: str = "training"):
    ok = leaves.filter(F.col("start_date") <= F.col("end_date"))
    return ok.filter(F.col("absence_type") == training_type), ok.filter(F.col("absence_type") != training_type)


def training_rest(leaves: DataFrame) -> DataFrame:
    """The trainings, each with the leave ending the day before it and the leave starting the day
    after it (smallest id), with inclusive lengths."""
    tr, lv = trainings_and_leaves(leaves)
    days = F.datediff("end_date", "start_date") + 1
    before = lv.groupBy(F.col("employee_id").alias("_be"), F.col("end_date").alias("_bd")).agg(
        F.min(F.struct(F.col("leave_id"), days.alias("n"))).alias("_b"))
    after = lv.groupBy(F.col("employee_id").alias("_ae"), F.col("start_date").alias("_ad")).agg(
        F.min(F.struct(F.col("leave_id"), days.alias("n"))).alias("_a"))
    t = tr.withColumn("training_days", days.cast("int"))
    t = t.join(before, (F.col("employee_id") == F.col("_be")) & (F.col("_bd") == F.date_sub("start_date", 1)), "left")
    t = t.join(after, (F.col("employee_id") == F.col("_ae")) & (F.col("_ad") == F.date_add("end_date", 1)), "left")
    return t.select(*tr.columns, "training_days",
                    F.col("_b.leave_id").alias("leave_before_id"), F.col("_b.n").cast("int").alias("leave_before_days"),
                    F.col("_a.leave_id").alias("leave_after_id"), F.col("_a.n").cast("int").alias("leave_after_days"))


def training_renewal(leaves: DataFrame) -> DataFrame:
    """Latest-first rank of trainings per employee and category and the comparison of each
    start with the expiry of the previous training."""
    tr, _ = trainings_and_leaves(leaves)
    w = Window.partitionBy("employee_id", "category_id").orderBy(F.col("start_date").desc(), F.col("leave_id").desc())
    t = (tr.withColumn("latest_rank", F.row_number().over(w))
         .withColumn("last_expire", F.lead("expire_date").over(w)))
    t = t.withColumn("days_from_expire", F.datediff("last_expire", "end_date"))
    le, sd = F.col("last_expire"), F.col("start_date")
    ren = (F.when(le.isNull(), "First").when(le > sd, "Earlier").when(le == sd, "SameDay").otherwise("Later"))
    return t.withColumn("renewal", ren)


def training_follow_on(leaves: DataFrame) -> DataFrame:
    """For trainings held in several phases (same employee and category, several start days),
    the next phase after each one's start, and whether it started before, on or after the
    expiry of the one before.

    The next training is found with a window (lead over the employee x category timeline)
    instead of pairing every training with every later one.
    """
    tr, _ = trainings_and_leaves(leaves)
    phase_keys = ["employee_id", "category_id", "expire_date"]
    ph = tr.groupBy(*phase_keys).agg(F.countDistinct("start_date").alias("phases"),
                                     F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"),
                                     F.min("leave_id").alias("leave_id"))
    whole = Window.partitionBy("employee_id", "category_id")
    ph = ph.withColumn("phases", F.sum("phases").over(whole))
    ph = ph.withColumn("phase_kind", F.when(F.col("phases") > 1, "Multiple").otherwise("Single"))
    w = Window.partitionBy("employee_id", "category_id").orderBy("first_start", "leave_id")
    ph = (ph.withColumn("next_start", F.lead("first_start").over(w))
          .withColumn("next_leave_id", F.lead("leave_id").over(w)))
    ex, nx = F.col("expire_date"), F.col("next_start")
    label = (F.when(nx.isNull(), "Not Occured Yet").when(ex > nx, "Earlier").when(ex == nx, "SameDay")
             .otherwise("Later"))
    due = F.abs(F.datediff(ex, nx))
    return ph.filter(F.col("phase_kind") == "Multiple").select(
        "leave_id", *phase_keys, "phases", "first_start", "last_end", "next_leave_id", "next_start",
        label.alias("follow_on"), due.alias("due_days"))


def clearance_levels(crew: DataFrame, legs: DataFrame) -> DataFrame:
    """Distinct sectors and aircraft each employee has operated (rostered on a programmed
    flight of that sector and aircraft) and the clearance level: All when the employee
    covers every sector in the programme, else by count (Three+ / Two / One)."""
    c = crew.select("employee_id", "sector_pair", "aircraft_reg").distinct()
    g = c.groupBy("employee_id").agg(F.countDistinct("sector_pair").alias("sectors"),
                                     F.countDistinct("aircraft_reg").alias("aircraft"))
    g = with_scalar(g, c, F.countDistinct("sector_pair"), "_total")
    lvl = (F.when(F.col("sectors") == F.col("_total"), "All").when(F.col("sectors") >= 3, "Three")
           .when(F.col("sectors") == 2, "Two").when(F.col("sectors") == 1, "One").otherwise("None"))
    return g.withColumn("clearance_level", lvl).drop("_total")


def training_plan(leaves: DataFrame, as_of: dt.date) -> DataFrame:
    """Each training with the leave around it and each later training of the same employee and
    category, whether that came before or after expiry, and by how many days."""
    t = training_rest(leaves)
    later = trainings_and_leaves(leaves)[0].select(
        F.col("employee_id").alias("_e"), F.col("category_id").alias("_c"), F.col("leave_id").alias("followed_by_id"), F.col("start_date").alias("_next"))
    same = (F.col("employee_id") == F.col("_e")) & (F.col("category_id") == F.col("_c"))
    t = t.join(later, same & (F.col("followed_by_id") > F.col("leave_id")) & (F.col("_next") > F.col("start_date")), "left")
    expiry, following = F.col("expire_date"), F.col("_next")
    timing = (F.when(expiry > following, "Earlier").when(expiry == following, "SameDay").when(expiry < following, "Later")
              .otherwise("Not Occured Yet"))
    label = (F.when(expiry.isNull(), None).when(following.isNotNull(), F.concat(F.lit("Days "), timing))
             .when(expiry > F.lit(as_of), "Days Remaining").otherwise("Days Exceed"))
    return (t.withColumn("timing", timing).withColumn("due_label", label)
            .withColumn("due_days", F.abs(F.datediff(expiry, F.coalesce(following, F.lit(as_of))))))
