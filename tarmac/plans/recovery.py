"""Abandoned booking jobs: stage drop-out, the failure roll-up, ticketed identities and
same-day retry recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import recovery
from tarmac.operators.sales import consolidate_bookings
from tarmac.plans.commerce import _CONSOLIDATED_SQL
from tarmac.functions.columns import device, lower_trim
from tarmac.functions.frames import cut_lineage
from tarmac.sources.parts import table_home, write_parts
from tarmac.sources.sinks import publish_all
from tarmac.sources.tables import read


def _staged(spark, folder):
    return recovery.stage_dropout(consolidate_bookings(read(spark, folder, "bookings")),
                                  read(spark, folder, "booking_details"), read(spark, folder, "payments"),
                                  read(spark, folder, "tickets"))


def booking_stage_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """The stage each consolidated booking stopped at (null when completed)."""
    return _staged(spark, folder).select("id", "booking_date", "failed_stage")


_STAGED_SQL = f"""(
  SELECT b.*, CAST(b.created_at AS DATE) AS booking_date,
    CASE WHEN b.id NOT IN (SELECT flight_booking_id FROM booking_details) THEN 'detail'
         WHEN b.id NOT IN (SELECT flight_booking_id FROM payments WHERE lower(payment_status) = 'success') THEN 'payment'
         WHEN b.id NOT IN (SELECT flight_booking_id FROM tickets) THEN 'ticket' END AS failed_stage
  FROM ({_CONSOLIDATED_SQL}) b)"""

BOOKING_STAGE_DROPOUT_SQL = f"SELECT id, booking_date, failed_stage FROM {_STAGED_SQL}"


def failure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Failed bookings and users per day, stage, device, country, class and sector."""
    return recovery.failure_rollup(_staged(spark, folder), read(spark, folder, "booking_details")).select(
        "booking_date", "failed_stage", "device", "country", "class_id", "sector_pair", "failed_bookings", "failed_users")


FAILURE_ROLLUP_SQL = f"""
WITH f AS (SELECT * FROM {_STAGED_SQL} WHERE failed_stage IS NOT NULL),
d AS (SELECT flight_booking_id, arg_min(upper(class_id), id) AS class_id, arg_min(sector_pair, id) AS sector_pair
      FROM booking_details GROUP BY 1)
SELECT f.booking_date, f.failed_stage, CASE WHEN lower(f.type) = 'web' THEN 'Web' ELSE 'Mobile' END AS device, f.country,
  CASE WHEN f.failed_stage = 'detail' THEN NULL ELSE d.class_id END AS class_id,
  CASE WHEN f.failed_stage = 'detail' THEN NULL ELSE d.sector_pair END AS sector_pair,
  count(DISTINCT f.booking_id) AS failed_bookings, count(DISTINCT CASE WHEN f.user_id <> 0 THEN f.user_id END) AS failed_users
FROM f LEFT JOIN d ON d.flight_booking_id = f.id GROUP BY 1, 2, 3, 4, 5, 6
"""


def ticket_identity(spark: SparkSession, folder: str) -> DataFrame:
    """One ticketed record per booking with the booking identity."""
    return recovery.ticket_identity(read(spark, folder, "tickets"), read(spark, folder, "bookings")).select(
        "flight_booking_id", "ticket_id", "ticket_date", "email", "contact", "user_id")


TICKET_IDENTITY_SQL = """
SELECT t.flight_booking_id, t.ticket_id, t.ticket_date, lower(trim(b.email)) AS email, trim(b.contact) AS contact, b.user_id
FROM (SELECT flight_booking_id, min(id) AS ticket_id, CAST(min(created_at) AS DATE) AS ticket_date FROM tickets GROUP BY 1) t
JOIN bookings b ON b.id = t.flight_booking_id
"""


def abandoned_retry_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed booking with its similarity class and the same-day success that
    recovered it, if any."""
    staged = recovery.with_identity(_staged(spark, folder), read(spark, folder, "app_users"))
    failed = staged.filter(F.col("failed_stage").isNotNull())
    success = staged.filter(F.col("failed_stage").isNull())
    return recovery.retry_match(failed, success).select(
        "id", "booking_id", "booking_date", "failed_stage", "similarity", "uid", "recovered", "recovered_by",
        "matched_rule")


def abandoned_retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Daily recovery of failed bookings by stage and identity similarity class."""
    return recovery.recovery_summary(abandoned_retry_detail(spark, folder)).select(
        "booking_date", "failed_stage", "similarity", "failed_bookings", "recovered_bookings", "recovery_rate",
        "registered_users", "matched_rules")


def abandoned_booking_followup(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Every abandoned booking (of one booking day, if given) with the stage it failed at and the
    account of its person, if there is one."""
    failed = _staged(spark, folder).filter(F.col("failed_stage").isNotNull())
    if day is not None:
        failed = failed.filter(F.col("booking_date") == F.lit(day))
    return recovery.with_account(failed, read(spark, folder, "app_users")).select(
        "id", "booking_date", "failed_stage", "email", "contact", "traceable", "account_id", "account_email", "account_contact")


ABANDONED_BOOKING_FOLLOWUP_SQL = f"""
WITH u AS (SELECT DISTINCT id, nullif(lower(trim(email)), '') AS email, nullif(trim(contact), '') AS contact FROM app_users),
f AS (SELECT id, booking_date, failed_stage, user_id, nullif(lower(trim(email)), '') AS email, nullif(trim(contact), '') AS contact
      FROM {_STAGED_SQL} WHERE failed_stage IS NOT NULL),
e AS (SELECT email, min(id) AS id FROM u GROUP BY 1), c AS (SELECT contact, min(id) AS id FROM u GROUP BY 1),
m AS (SELECT f.*, coalesce(i.id, e.id, c.id) AS account_id FROM f LEFT JOIN (SELECT DISTINCT id FROM u) i ON f.user_id <> 0 AND i.id = f.user_id
      LEFT JOIN e ON e.email = f.email LEFT JOIN c ON c.contact = f.contact)
SELECT m.id, booking_date, failed_stage, m.email, m.contact, coalesce(user_id <> 0, false) OR m.email IS NOT NULL OR m.contact IS NOT NULL AS traceable,
  account_id, u.email AS account_email, u.contact AS account_contact
FROM m LEFT JOIN u ON u.id = m.account_id
"""


def publish_booking_followup(spark: SparkSession, folder: str, out: str, day: dt.date | None = None) -> dict:
    """Write traceable and untraceable abandoned bookings as separate tables."""
    rows = cut_lineage(abandoned_booking_followup(spark, folder, day))
    return publish_all({"traceable": rows.filter("traceable"), "untraceable": rows.filter("not traceable")}, out)


def recovered_customers_daily(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per day, failed stage and person: the failed bookings, the retries of the same day that got
    further, and whether a ticket came of them.

    Failed bookings without such a retry are written to ``out``, with one part per stage."""
    clean = lambda c: F.nullif(c, F.lit(""))
    sectors = read(spark, folder, "booking_details").groupBy(F.col("flight_booking_id").alias("id")).agg(F.collect_set("sector_pair").alias("sectors"))
    ticketed = read(spark, folder, "tickets").select(F.col("flight_booking_id").alias("id")).distinct().withColumn("ticketed", F.lit(True))
    attempts = cut_lineage(_staged(spark, folder).join(sectors, "id", "left").join(ticketed, "id", "left").select(
        "id", "booking_date", "failed_stage", "created_at", device("type").alias("device"), clean(lower_trim("email")).alias("email"),
        clean(F.trim("contact")).alias("contact"), "user_id", F.coalesce("sectors", F.expr("array()").cast("array<string>")).alias("sectors"),
        F.coalesce("ticketed", F.lit(False)).alias("ticketed")))
    failed = recovery.with_account(attempts.filter(F.col("failed_stage").isNotNull()), read(spark, folder, "app_users"))
    people, left = recovery.same_day_retries(failed, attempts)
    write_parts(left.select("id", "booking_date", "failed_stage", "email", "contact", "traceable", "account_id"),
                out or table_home(spark, "failed_without_retry", folder), F.col("failed_stage"), keep="none")
    return people.select("booking_date", "failed_stage", "person", "failed_bookings", "passed_bookings", "failed_at", "passed_at",
                         "failed_devices", "passed_devices", "passed_sectors", "people", "ticketed")


RECOVERED_CUSTOMERS_DAILY_SQL = f"""
WITH a AS (SELECT id, booking_date, created_at, CASE WHEN lower(type) = 'web' THEN 'Web' ELSE 'Mobile' END AS device, user_id,
    nullif(lower(trim(email)), '') AS email, nullif(trim(contact), '') AS contact,
    CASE failed_stage WHEN 'detail' THEN 1 WHEN 'payment' THEN 2 WHEN 'ticket' THEN 3 ELSE 4 END AS reached,
    id IN (SELECT flight_booking_id FROM tickets) AS ticketed FROM {_STAGED_SQL}),
f AS (SELECT w.*, a.created_at, a.device, a.user_id, a.reached,
    coalesce(w.account_email, w.email, w.contact, w.account_contact, a.user_id::VARCHAR) AS person
  FROM ({ABANDONED_BOOKING_FOLLOWUP_SQL}) w JOIN a ON a.id = w.id),
p AS (SELECT f.booking_date, f.failed_stage, f.person, f.id AS f_id, f.created_at AS f_at, f.device AS f_device, f.email AS f_email,
    a.id, a.created_at, a.device, a.email, a.ticketed
  FROM f JOIN a ON a.booking_date = f.booking_date AND a.reached > f.reached AND (
    a.email = f.email OR a.email = f.account_email OR a.contact = f.account_contact OR (a.contact = f.contact AND f.email = f.account_email)
    OR (f.email IS NULL AND f.contact IS NULL AND a.user_id = f.user_id AND a.user_id <> 0))),
s AS (SELECT booking_date, failed_stage, person, list_sort(list(DISTINCT d.sector_pair)) AS sectors
  FROM p JOIN booking_details d ON d.flight_booking_id = p.id WHERE d.sector_pair IS NOT NULL GROUP BY ALL),
e AS (SELECT booking_date, failed_stage, person, list_sort(list(DISTINCT email)) AS people FROM (
    SELECT booking_date, failed_stage, person, f_email AS email FROM p UNION ALL SELECT booking_date, failed_stage, person, email FROM p)
  WHERE email IS NOT NULL GROUP BY ALL),
g AS (SELECT booking_date, failed_stage, person, list_sort(list(DISTINCT f_id)) AS failed_bookings, list_sort(list(DISTINCT id)) AS passed_bookings,
    list_sort(list(DISTINCT f_at)) AS failed_at, list_sort(list(DISTINCT created_at)) AS passed_at,
    list_sort(list(DISTINCT f_device)) AS failed_devices, list_sort(list(DISTINCT device)) AS passed_devices, bool_or(ticketed) AS ticketed
  FROM p GROUP BY ALL)
SELECT g.* EXCLUDE (ticketed), coalesce(s.sectors, []) AS passed_sectors, coalesce(e.people, []) AS people, g.ticketed
FROM g LEFT JOIN s USING (booking_date, failed_stage, person) LEFT JOIN e USING (booking_date, failed_stage, person)
"""
