"""Flight operations, crew and maintenance jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.frames import with_scalar
from tarmac.operators import flight_ops as fo
from tarmac.operators import titles
from tarmac.operators import maintenance as mx
from tarmac.sources.tables import read


def _live(spark, folder):
    return fo.live_legs(read(spark, folder, "flight_legs"))


def _programmed(spark, folder):
    return fo.programme_current(read(spark, folder, "programme_items"))


def live_leg_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Flight legs that were not soft-deleted, ready for analysis."""
    return _live(spark, folder).select(
        "id", "flight_number", "sector_pair", "aircraft_reg", "flight_date", "chocks_off", "take_off", "touch_down",
        "chocks_on", "pax_adult", "pax_child", "fuel_consumption")


_LIVE_SQL = "(SELECT * FROM flight_legs WHERE deleted_at IS NULL AND lower(trim(is_deleted)) <> 'true')"

LIVE_LEG_CLEANUP_SQL = f"""
SELECT id, flight_number, sector_pair, aircraft_reg, flight_date, chocks_off, take_off, touch_down, chocks_on,
  pax_adult, pax_child, fuel_consumption FROM {_LIVE_SQL}
"""


def flight_block_times(spark: SparkSession, folder: str) -> DataFrame:
    """Block, airborne and taxi minutes of every live leg."""
    return fo.block_times(_live(spark, folder)).select(
        "id", "flight_number", "sector_pair", "flight_date", "block_min", "air_min", "taxi_out_min", "taxi_in_min")


def _mins(a, b):
    return f"(epoch_us({a}) - epoch_us({b})) / 60000000.0"


_TIMED_SQL = f"""(SELECT *, {_mins('chocks_on', 'chocks_off')} AS block_min, {_mins('touch_down', 'take_off')} AS air_min,
  {_mins('take_off', 'chocks_off')} AS taxi_out_min, {_mins('chocks_on', 'touch_down')} AS taxi_in_min FROM {_LIVE_SQL})"""

FLIGHT_BLOCK_TIMES_SQL = f"""
SELECT id, flight_number, sector_pair, flight_date, block_min, air_min, taxi_out_min, taxi_in_min FROM {_TIMED_SQL}
"""


def flight_hours_by_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Block and airborne totals per flight number, sector and date with a hashed key."""
    return fo.flight_totals(fo.block_times(_live(spark, folder))).select(
        "flight_key", "flight_number", "sector_pair", "flight_date", "legs", "block_min", "air_min")


_TOTALS_SQL = f"""(SELECT sha256(concat_ws('|', coalesce(flight_number, ''), coalesce(sector_pair, ''),
     coalesce(strftime(flight_date, '%Y-%m-%d'), ''))) AS flight_key,
  flight_number, sector_pair, flight_date, count(*) AS legs, sum(block_min) AS block_min, sum(air_min) AS air_min
  FROM {_TIMED_SQL} GROUP BY flight_number, sector_pair, flight_date)"""

FLIGHT_HOURS_BY_FLIGHT_SQL = f"SELECT * FROM {_TOTALS_SQL}"


def _clock(c):
    ok = f"""regexp_matches({c}, '^\\s*"?\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?"?\\s*$')"""
    h = f"""try_cast(regexp_extract({c}, '^\\s*"?(\\d{{1,2}}):', 1) AS INT)"""
    m = f"""try_cast(regexp_extract({c}, '^\\s*"?\\d{{1,2}}:(\\d{{2}})', 1) AS INT)"""
    s = f"""coalesce(try_cast(nullif(regexp_extract({c}, '^\\s*"?\\d{{1,2}}:\\d{{2}}:(\\d{{2}})', 1), '') AS INT), 0)"""
    return f"(CASE WHEN {ok} AND {h} < 24 AND {m} < 60 AND {s} < 60 THEN {h} * 3600 + {m} * 60 + {s} END)::INT"


_CURRENT_SQL = """(SELECT * FROM programme_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"""

_PROG_SQL = f"""(
  SELECT p.*, o.occ_status, o.occ_atd_sec,
    CASE WHEN (p.eta_sec - p.etd_sec) / 60.0 < 0 THEN (p.eta_sec - p.etd_sec) / 60.0 + 1440
         ELSE (p.eta_sec - p.etd_sec) / 60.0 END AS planned_min
  FROM (SELECT *, {_clock('etd')} AS etd_sec, {_clock('eta')} AS eta_sec FROM {_CURRENT_SQL} c WHERE item_type = 'programmed') p
  LEFT JOIN (SELECT parent_id, arg_max(status, id) AS occ_status, {_clock('arg_max(atd, id)')} AS occ_atd_sec
             FROM {_CURRENT_SQL} c2 WHERE item_type = 'occ' GROUP BY parent_id) o ON o.parent_id = p.id)"""


def programme_current_items(spark: SparkSession, folder: str) -> DataFrame:
    """Current programmed flights with planned clocks, duration and operations status."""
    return _programmed(spark, folder).select(
        "id", "programme_date", "flight_number", "sector_pair", "aircraft_reg", "etd_sec", "eta_sec", "planned_min",
        "occ_status", "occ_atd_sec")


PROGRAMME_CURRENT_ITEMS_SQL = f"""
SELECT id, programme_date, flight_number, sector_pair, aircraft_reg, etd_sec, eta_sec, planned_min, occ_status, occ_atd_sec
FROM {_PROG_SQL}
"""


def plan_vs_flown(spark: SparkSession, folder: str) -> DataFrame:
    """Flight programme reconciled with the flown legs."""
    return fo.plan_vs_flown(_live(spark, folder), _programmed(spark, folder))


PLAN_VS_FLOWN_SQL = f"""
WITH f AS (SELECT DISTINCT flight_number, sector_pair, flight_date FROM {_LIVE_SQL}),
p AS (SELECT DISTINCT flight_number, sector_pair, programme_date AS flight_date FROM {_PROG_SQL}),
m AS (SELECT max(flight_date) AS mx FROM {_LIVE_SQL})
SELECT coalesce(f.flight_number, p.flight_number) AS flight_number, coalesce(f.sector_pair, p.sector_pair) AS sector_pair,
  coalesce(f.flight_date, p.flight_date) AS flight_date,
  CASE WHEN f.flight_number IS NOT NULL AND p.flight_number IS NOT NULL THEN 'Flew' WHEN f.flight_number IS NOT NULL THEN 'AddOn'
       WHEN p.flight_date <= (SELECT mx FROM m) THEN 'Cancelled-Merged' ELSE 'DataYetToBeUpdated' END AS status
FROM f FULL OUTER JOIN p ON f.flight_number = p.flight_number AND f.sector_pair = p.sector_pair AND f.flight_date = p.flight_date
"""


def flight_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Departure and arrival delay of each flown leg against its programmed slot."""
    return fo.delay_report(_live(spark, folder), _programmed(spark, folder)).select(
        "leg_id", "programme_item_id", "flight_number", "sector_pair", "flight_date", "dep_diff", "arr_diff",
        "dep_status", "delay_range")


FLIGHT_DELAY_REPORT_SQL = f"""
WITH p AS (SELECT *, programme_date AS flight_date,
             row_number() OVER (PARTITION BY flight_number, sector_pair, programme_date ORDER BY etd_sec, id) AS rn FROM {_PROG_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY flight_number, sector_pair, flight_date ORDER BY take_off, id) AS rn FROM {_LIVE_SQL}),
j AS (SELECT l.id AS leg_id, p.id AS programme_item_id, l.flight_number, l.sector_pair, l.flight_date,
        (floor(epoch(l.take_off) / 60) - floor((epoch(l.flight_date::TIMESTAMP) + p.etd_sec) / 60))::INT AS dep_diff,
        (floor(epoch(l.touch_down) / 60) - floor((epoch(l.flight_date::TIMESTAMP) + p.eta_sec) / 60))::INT AS arr_diff
      FROM l JOIN p USING (flight_number, sector_pair, flight_date, rn))
SELECT *, CASE WHEN abs(dep_diff) <= 30 THEN 'WithIn3oMinutesWindow' WHEN dep_diff > 30 THEN 'Delay'
               WHEN dep_diff < -30 THEN 'Early' ELSE 'Unknown' END AS dep_status,
  CASE WHEN abs(dep_diff) BETWEEN 31 AND 40 THEN '30-40' WHEN abs(dep_diff) BETWEEN 41 AND 50 THEN '40-50'
       WHEN abs(dep_diff) BETWEEN 51 AND 60 THEN '50-60' WHEN abs(dep_diff) > 60 THEN 'Above60' ELSE 'NotDelay' END AS delay_range
FROM j
"""


def _crew(spark, folder):
    return fo.rostered_crew(_programmed(spark, folder))


def leave_flight_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Crew rostered on programmed flights dated inside their own leave or training."""
    c = fo.leave_conflicts(read(spark, folder, "crew_leaves"), _crew(spark, folder))
    return c.select("leave_id", "employee_id", "programme_item_id", "programme_date", "absence_type", "role",
                    "flight_number", "sector_pair")


_CREW_SQL = f"""(
  SELECT programme_item_id, programme_date, flight_number, sector_pair, aircraft_reg, employee_id,
    CASE WHEN min(pos) = 1 THEN 'Captain' WHEN min(pos) = 2 THEN 'First Officer' ELSE 'Cabin Crew' END AS role
  FROM (SELECT id AS programme_item_id, programme_date, flight_number, sector_pair, aircraft_reg,
               unnest(crew_ids) AS employee_id, generate_subscripts(crew_ids, 1) AS pos
        FROM {_PROG_SQL} WHERE crew_ids IS NOT NULL)
  GROUP BY ALL)"""

_CONFLICTS_SQL = f"""(
  SELECT l.leave_id, l.employee_id, c.programme_item_id, c.programme_date, l.absence_type, c.role, c.flight_number, c.sector_pair
  FROM crew_leaves l JOIN {_CREW_SQL} c ON c.employee_id = l.employee_id
   AND c.programme_date BETWEEN l.start_date AND l.end_date)"""

LEAVE_FLIGHT_CONFLICTS_SQL = f"SELECT * FROM {_CONFLICTS_SQL}"


def leave_deviation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee: distinct days rostered during leave, the latest one and the reasons."""
    return fo.conflict_summary(leave_flight_conflicts(spark, folder))


LEAVE_DEVIATION_SUMMARY_SQL = f"""
SELECT employee_id, count(DISTINCT programme_date) AS conflict_days, max(programme_date) AS last_conflict,
  array_to_string(list_sort(list_distinct(list(absence_type))), ', ') AS reasons
FROM {_CONFLICTS_SQL} GROUP BY employee_id
"""


def crew_flight_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly flights, block and airborne hours per crew member on flown rostered flights."""
    crew = _crew(spark, folder).select("employee_id", "flight_number", "sector_pair",
                                       F.col("programme_date").alias("flight_date")).distinct()
    tot = fo.flight_totals(fo.block_times(_live(spark, folder)))
    j = crew.join(tot, ["flight_number", "sector_pair", "flight_date"], "inner")
    return j.groupBy("employee_id", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.round(F.sum("block_min") / 60.0, 2).alias("block_hours"),
        F.round(F.sum("air_min") / 60.0, 2).alias("air_hours"))


CREW_FLIGHT_HOURS_SQL = f"""
WITH c AS (SELECT DISTINCT employee_id, flight_number, sector_pair, programme_date AS flight_date FROM {_CREW_SQL}),
j AS (SELECT c.employee_id, t.* FROM c JOIN {_TOTALS_SQL} t USING (flight_number, sector_pair, flight_date))
SELECT employee_id, date_trunc('month', flight_date)::DATE AS month, count(*) AS flights,
  round(sum(block_min) / 60.0, 2) AS block_hours, round(sum(air_min) / 60.0, 2) AS air_hours
FROM j GROUP BY ALL
"""


def leave_day_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day of every leave or training."""
    return fo.leave_days(read(spark, folder, "crew_leaves")).select(
        "leave_id", "leave_date", "employee_id", "absence_type", "absence_category")


LEAVE_DAY_EXPANSION_SQL = """
SELECT leave_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS leave_date, employee_id, absence_type,
  CASE WHEN lower(absence_type) LIKE '%leave%' THEN 'Personal' ELSE 'Professional' END AS absence_category
FROM crew_leaves WHERE start_date <= end_date
"""


def absent_leave_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Absence types each employee never took."""
    return fo.absent_combinations(read(spark, folder, "crew_leaves"))


ABSENT_LEAVE_COMBINATIONS_SQL = """
WITH t AS (SELECT DISTINCT absence_type FROM crew_leaves), e AS (SELECT DISTINCT employee_id FROM crew_leaves),
m AS (SELECT e.employee_id, t.absence_type FROM e, t
      WHERE NOT EXISTS (SELECT 1 FROM crew_leaves l WHERE l.employee_id = e.employee_id AND l.absence_type = t.absence_type))
SELECT employee_id, count(*) AS missing_count, array_to_string(list_sort(list(absence_type)), ', ') AS missing_types
FROM m GROUP BY employee_id
"""


def training_rest_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Leave just before and just after each training, with lengths."""
    return fo.training_rest(read(spark, folder, "crew_leaves")).select(
        "leave_id", "employee_id", "training_days", "leave_before_id", "leave_before_days", "leave_after_id", "leave_after_days")


TRAINING_REST_ADJACENCY_SQL = """
WITH ok AS (SELECT * FROM crew_leaves WHERE start_date <= end_date),
t AS (SELECT * FROM ok WHERE absence_type = 'training'), l AS (SELECT * FROM ok WHERE absence_type <> 'training'),
b AS (SELECT t.leave_id, min(l.leave_id) AS bid FROM t JOIN l ON l.employee_id = t.employee_id AND l.end_date = t.start_date - 1 GROUP BY 1),
a AS (SELECT t.leave_id, min(l.leave_id) AS aid FROM t JOIN l ON l.employee_id = t.employee_id AND l.start_date = t.end_date + 1 GROUP BY 1)
SELECT t.leave_id, t.employee_id, (t.end_date - t.start_date + 1)::INT AS training_days,
  b.bid AS leave_before_id, (lb.end_date - lb.start_date + 1)::INT AS leave_before_days,
  a.aid AS leave_after_id, (la.end_date - la.start_date + 1)::INT AS leave_after_days
FROM t LEFT JOIN b ON b.leave_id = t.leave_id LEFT JOIN l lb ON lb.leave_id = b.bid
LEFT JOIN a ON a.leave_id = t.leave_id LEFT JOIN l la ON la.leave_id = a.aid
"""


def training_renewal_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each training's start against the expiry of the previous one of its category."""
    return fo.training_renewal(read(spark, folder, "crew_leaves")).select(
        "leave_id", "employee_id", "category_id", F.col("latest_rank").cast("int").alias("latest_rank"),
        "last_expire", "days_from_expire", "renewal")


TRAINING_RENEWAL_STATUS_SQL = """
WITH t AS (SELECT *, row_number() OVER w AS latest_rank, lead(expire_date) OVER w AS last_expire
           FROM crew_leaves WHERE absence_type = 'training' AND start_date <= end_date
           WINDOW w AS (PARTITION BY employee_id, category_id ORDER BY start_date DESC, leave_id DESC))
SELECT leave_id, employee_id, category_id, latest_rank::INT AS latest_rank, last_expire,
  (last_expire - end_date)::INT AS days_from_expire,
  CASE WHEN last_expire IS NULL THEN 'First' WHEN last_expire > start_date THEN 'Earlier'
       WHEN last_expire = start_date THEN 'SameDay' ELSE 'Later' END AS renewal
FROM t
"""


def training_follow_on(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-phase trainings with the next training of the same category and its timing
    against the expiry."""
    return fo.training_follow_on(read(spark, folder, "crew_leaves"))


def crew_clearance_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sectors and aircraft per rostered employee and the clearance level."""
    return fo.clearance_levels(_crew(spark, folder), _live(spark, folder))


def leave_roster_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each leave tagged by what it overlaps: programmed flights of the employee, roster duties, both
    or neither."""
    return fo.leave_assignment(read(spark, folder, "crew_leaves"), _crew(spark, folder)).select(
        "leave_id", "employee_id", "absence_type", "source", "start_date", "end_date", "assignment")


def training_catalogue_match(spark: SparkSession, folder: str) -> DataFrame:
    """Training records of the two HR systems (source 'hr' and 'roster'), matched by the title in the
    catalogue, employee and start date; records of one side alone stay, with a flag.

    Titles may be spelt differently: each 'hr' title stands for the most similar 'roster' title."""
    names = read(spark, folder, "leave_types").groupBy("absence_type", "category_id").agg(F.min(titles.normalise_title(F.col("name"))).alias("_name"))
    records = read(spark, folder, "crew_leaves").filter(F.lower("absence_type").contains("training")).join(names, ["absence_type", "category_id"], "left")
    records = records.withColumn("title", F.coalesce("_name", titles.normalise_title(F.concat_ws(" ", "absence_type", "category_id"))))
    hr, roster = (records.filter(F.col("source") == s) for s in ("hr", "roster"))
    hr = hr.join(titles.similar_titles(hr, roster), "title", "left").withColumn("title", F.coalesce("right_title", "title"))
    keys = ["title", "employee_id", "start_date"]
    j = hr.groupBy(*keys).agg(F.min("leave_id").alias("hr_leave_id")).join(
        roster.groupBy(*keys).agg(F.min("leave_id").alias("roster_leave_id")), keys, "full_outer")
    return j.withColumn("match", F.when(F.col("roster_leave_id").isNull(), "HR only").when(F.col("hr_leave_id").isNull(), "Roster only").otherwise("Matched"))


def department_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Two-level crew structure derived from the rosters: each employee's department is
    the role they hold most often (ties: the senior role), under the parent 'Flight
    Operations'; active means rostered on a current programmed flight in the last 90 days
    of the programme."""
    crew = _crew(spark, folder)
    order = F.when(F.col("role") == "Captain", 1).when(F.col("role") == "First Officer", 2).otherwise(3)
    counts = crew.groupBy("employee_id", "role").agg(F.count(F.lit(1)).alias("n"), F.max("programme_date").alias("last"))
    best = counts.groupBy("employee_id").agg(
        F.max_by("role", F.struct(F.col("n"), -order)).alias("department"), F.max("last").alias("last_rostered"))
    best = with_scalar(best, crew, F.max("programme_date"), "_last")
    return best.select("employee_id", F.lit("Flight Operations").alias("parent_department"), "department",
                       "last_rostered",
                       (F.datediff(F.col("_last"), F.col("last_rostered")) <= 90).alias("is_active"))


# ---------------------------------------------------------------- maintenance and fuel

def passenger_keying_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected adult and child passengers and flights per date and sector."""
    return mx.passenger_totals(_live(spark, folder))


def _fix(c):
    return f"(CASE WHEN {c} >= 1000 THEN round({c} / 100.0) WHEN {c} >= 100 THEN round({c} / 10.0) ELSE {c} END)"


PASSENGER_KEYING_FIX_SQL = f"""
SELECT flight_date, sector_pair, sum({_fix('pax_adult')})::BIGINT AS total_adult, sum({_fix('pax_child')})::BIGINT AS total_child,
  count(*) AS flights FROM {_LIVE_SQL} GROUP BY ALL
"""


def fuel_continuity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel chain check per aircraft: previous arrival plus uplift against departure."""
    return mx.fuel_continuity(_live(spark, folder)).select(
        "id", "aircraft_reg", "chocks_off", "prev_arrival", "expected_departure", "difference", "continuous")


FUEL_CONTINUITY_CHECK_SQL = f"""
WITH d AS (SELECT id, aircraft_reg, chocks_off, fuel_added, fuel_on_departure,
             lag(fuel_on_arrival) OVER (PARTITION BY aircraft_reg ORDER BY chocks_off, id) AS prev_arrival FROM {_LIVE_SQL})
SELECT id, aircraft_reg, chocks_off, prev_arrival, prev_arrival + fuel_added AS expected_departure,
  fuel_on_departure - (prev_arrival + fuel_added) AS difference,
  CASE WHEN prev_arrival IS NULL THEN 'First' WHEN abs(fuel_on_departure - (prev_arrival + fuel_added)) <= 0.05 THEN 'Yes'
       ELSE 'No' END AS continuous
FROM d
"""


def fuel_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly count and share of legs with zero or negative recorded fuel consumption."""
    return mx.fuel_anomaly_rate(_live(spark, folder))


FUEL_ANOMALY_RATE_SQL = f"""
SELECT year(flight_date)::INT AS year, count(*) AS legs, count(*) FILTER (WHERE fuel_consumption <= 0) AS non_positive,
  round(count(*) FILTER (WHERE fuel_consumption <= 0) * 100.0 / count(*), 2) AS non_positive_pct
FROM {_LIVE_SQL} GROUP BY 1
"""


def station_sector_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Operations sectors mapped to the commerce system's sector codes via stations."""
    return mx.station_sector_bridge(read(spark, folder, "flight_legs"), read(spark, folder, "booking_details"))


def maintenance_inspection_status(spark: SparkSession, folder: str) -> DataFrame:
    """Last, current and due values of each scheduled inspection per aircraft and model, with the
    unit of its interval; deleted legs and orders don't count."""
    orders = read(spark, folder, "work_orders").filter(F.lower(F.trim("is_deleted")) == "false")
    return mx.inspection_status(fo.block_times(_live(spark, folder)), orders).select(
        "aircraft_reg", "model_name", "inspection", "unit", "frequency", "done_on", "done_value", "current_value", "due_value", "remaining", "status")


MAINTENANCE_INSPECTION_STATUS_SQL = f"""
WITH o AS (SELECT * FROM work_orders WHERE lower(trim(is_deleted)) = 'false' AND aircraft_reg IS NOT NULL),
done AS (SELECT DISTINCT aircraft_reg, work_order_text AS inspection, (completed_at AT TIME ZONE 'UTC')::DATE AS day FROM o
         WHERE job_type = 'scheduled' AND completed_at IS NOT NULL AND work_order_text IS NOT NULL),
used AS (SELECT aircraft_reg, flight_date AS day, round(sum(coalesce(air_min, 0)))::BIGINT AS minutes, sum(coalesce(landings, 0)) AS cycles
         FROM {_TIMED_SQL} WHERE flight_date IS NOT NULL GROUP BY ALL),
at_day AS (SELECT d.aircraft_reg, d.day, coalesce(sum(minutes), 0) / 60.0 AS hours, coalesce(sum(cycles), 0) AS cycles
           FROM (SELECT DISTINCT aircraft_reg, day FROM done UNION SELECT aircraft_reg, day FROM used) d
           LEFT JOIN used u ON u.aircraft_reg = d.aircraft_reg AND u.day <= d.day GROUP BY ALL),
counters AS (SELECT aircraft_reg, day, 'Hours' AS unit, hours::DOUBLE AS value FROM at_day UNION ALL SELECT aircraft_reg, day, 'Cycles', cycles::DOUBLE FROM at_day
             UNION ALL SELECT aircraft_reg, day, 'Days', (day - DATE '1970-01-01')::DOUBLE FROM at_day),
models AS (SELECT aircraft_reg, max(model_name) AS model_name FROM o GROUP BY 1),
readings AS (SELECT model_name, d.*, unit, value, value - lag(value) OVER (PARTITION BY d.aircraft_reg, inspection, unit ORDER BY d.day) AS since
             FROM done d JOIN counters c ON c.aircraft_reg = d.aircraft_reg AND c.day = d.day JOIN models m ON m.aircraft_reg = d.aircraft_reg),
f AS (SELECT model_name, inspection, unit, median(since) AS frequency FROM readings GROUP BY ALL),
l AS (SELECT aircraft_reg, model_name, inspection, unit, max(day) AS done_on, max(value) AS done_value FROM readings GROUP BY ALL),
r AS (SELECT aircraft_reg, l.model_name, l.inspection, l.unit, frequency, done_on, done_value,
        (SELECT max(value) FROM counters c WHERE c.aircraft_reg = l.aircraft_reg AND c.unit = l.unit) AS current_value,
        done_value + frequency AS due_value
      FROM l JOIN f ON f.model_name IS NOT DISTINCT FROM l.model_name AND f.inspection = l.inspection AND f.unit = l.unit)
SELECT *, due_value - current_value AS remaining, CASE WHEN frequency IS NULL THEN 'No Interval' WHEN due_value - current_value < 0 THEN 'Overdue'
  WHEN due_value - current_value <= 0.1 * frequency THEN 'Due Soon' ELSE 'OK' END AS status FROM r
"""


def flight_delay_remarks(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of the delay report with the remarks of their programmed slot and of each
    operations-control item that belongs to it."""
    items = fo.current_items(read(spark, folder, "programme_items"))
    slot = items.select(F.col("id").alias("programme_item_id"), F.col("remarks").alias("programmed_remarks"))
    control = items.filter("item_type = 'occ'").select(F.col("parent_id").alias("programme_item_id"), F.col("id").alias("occ_item_id"),
                                                       F.col("remarks").alias("occ_remarks"))
    legs = flight_delay_report(spark, folder)
    return legs.join(slot, "programme_item_id", "left").join(control, "programme_item_id", "left").select(
        "leg_id", "occ_item_id", "programme_item_id", "flight_number", "sector_pair", "flight_date", "dep_diff", "arr_diff",
        "dep_status", "delay_range", "programmed_remarks", "occ_remarks")


FLIGHT_DELAY_REMARKS_SQL = f"""
SELECT leg_id, o.id AS occ_item_id, programme_item_id, d.flight_number, d.sector_pair, d.flight_date, dep_diff, arr_diff, dep_status,
  delay_range, p.remarks AS programmed_remarks, o.remarks AS occ_remarks
FROM ({FLIGHT_DELAY_REPORT_SQL}) d LEFT JOIN {_CURRENT_SQL} p ON p.id = programme_item_id
LEFT JOIN (SELECT * FROM {_CURRENT_SQL} WHERE item_type = 'occ') o ON o.parent_id = programme_item_id
"""


def leave_type_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Leave and training types that were taken at least once, as their source systems define them."""
    taken = read(spark, folder, "crew_leaves").filter("start_date <= end_date").select("absence_type", "category_id")
    personal = F.lower("absence_type").contains("leave")
    return read(spark, folder, "leave_types").join(taken, ["absence_type", "category_id"], "left_semi").select(
        "id", "source_system", "absence_type", "category_id", "name",
        F.when(personal, "Personal").otherwise("Professional").alias("absence_category"))


LEAVE_TYPE_USAGE_SQL = """
SELECT id, source_system, absence_type, category_id, name,
  CASE WHEN lower(absence_type) LIKE '%leave%' THEN 'Personal' ELSE 'Professional' END AS absence_category
FROM leave_types t WHERE EXISTS (SELECT 1 FROM crew_leaves l WHERE l.start_date <= l.end_date AND l.absence_type = t.absence_type
                                 AND l.category_id = t.category_id)
"""


def training_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Start dates of each training category with the start before it among all trainings.

    The window runs over distinct days and categories, whose number the calendar bounds."""
    trainings, _ = fo.trainings_and_leaves(read(spark, folder, "crew_leaves"))
    starts = trainings.select("category_id", "start_date").distinct()
    return starts.withColumn("last_training_date", F.lag("start_date").over(Window.orderBy("start_date", "category_id")))


TRAINING_FREQUENCY_SQL = """
SELECT category_id, start_date, lag(start_date) OVER (ORDER BY start_date, category_id NULLS FIRST) AS last_training_date
FROM (SELECT DISTINCT category_id, start_date FROM crew_leaves WHERE absence_type = 'training' AND start_date <= end_date)
"""


def absence_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with duty during their own leave: how often, why and how recently, beside the
    absence types they never took."""
    conflicts = leave_flight_conflicts(spark, folder)
    category = F.when(F.lower("absence_type").contains("leave"), "Personal").otherwise("Professional")
    kinds = conflicts.groupBy("employee_id").agg(F.array_join(F.sort_array(F.collect_set(category)), ", ").alias("absence_categories"))
    return fo.conflict_summary(conflicts).join(kinds, "employee_id").join(absent_leave_combinations(spark, folder), "employee_id").select(
        "employee_id", "conflict_days", "last_conflict", "absence_categories", "reasons", "missing_count", "missing_types")


ABSENCE_SUMMARY_SQL = f"""
SELECT employee_id, conflict_days, last_conflict, absence_categories, reasons, missing_count, missing_types
FROM ({LEAVE_DEVIATION_SUMMARY_SQL}) JOIN ({ABSENT_LEAVE_COMBINATIONS_SQL}) USING (employee_id)
JOIN (SELECT employee_id, array_to_string(list_sort(list_distinct(list(
        CASE WHEN lower(absence_type) LIKE '%leave%' THEN 'Personal' ELSE 'Professional' END))), ', ') AS absence_categories
      FROM {_CONFLICTS_SQL} GROUP BY employee_id) USING (employee_id)
"""


def recent_work_orders(spark: SparkSession, folder: str, since: str = "2025-01-01 00:00:00") -> DataFrame:
    """Work orders from ``since`` (UTC) on, without deleted ones."""
    live = F.lower(F.trim("is_deleted")) == "false"
    return read(spark, folder, "work_orders").filter((F.col("work_order_date") >= F.lit(since).cast("timestamp")) & live).select(
        "id", "work_order_no", "work_order_date", "work_order_text", "aircraft_reg", "model_name", "job_type", "completed_at", "is_closed")


RECENT_WORK_ORDERS_SQL = """
SELECT id, work_order_no, work_order_date, work_order_text, aircraft_reg, model_name, job_type, completed_at, is_closed
FROM work_orders WHERE work_order_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND lower(trim(is_deleted)) = 'false'
"""


def training_plan_trend(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Training plan report: trainings with the leave around them and the trainings that follow."""
    return fo.training_plan(read(spark, folder, "crew_leaves"), as_of).select(
        "leave_id", "followed_by_id", "employee_id", "category_id", "start_date", "end_date", "expire_date", "training_days",
        "leave_before_days", "leave_after_days", "timing", "due_days", "due_label")


TRAINING_PLAN_TREND_SQL = f"""
WITH t AS (SELECT * FROM crew_leaves WHERE absence_type = 'training' AND start_date <= end_date),
r AS ({TRAINING_REST_ADJACENCY_SQL}),
p AS (SELECT t.*, n.leave_id AS followed_by_id, n.start_date AS next_start FROM t LEFT JOIN t n ON n.employee_id = t.employee_id
      AND n.category_id = t.category_id AND n.leave_id > t.leave_id AND n.start_date > t.start_date)
SELECT leave_id, followed_by_id, p.employee_id, category_id, start_date, end_date, expire_date, training_days, leave_before_days, leave_after_days,
  CASE WHEN expire_date > next_start THEN 'Earlier' WHEN expire_date = next_start THEN 'SameDay' WHEN expire_date < next_start THEN 'Later'
       ELSE 'Not Occured Yet' END AS timing,
  abs(expire_date - coalesce(next_start, DATE '2024-12-31'))::INT AS due_days,
  CASE WHEN expire_date > next_start THEN 'Days Earlier' WHEN expire_date = next_start THEN 'Days SameDay' WHEN expire_date < next_start THEN 'Days Later'
       WHEN expire_date > DATE '2024-12-31' THEN 'Days Remaining' WHEN expire_date IS NOT NULL THEN 'Days Exceed' END AS due_label
FROM p JOIN r USING (leave_id)
"""
