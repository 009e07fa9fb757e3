"""Lake maintenance jobs: raw snapshots, table profiles and priorities, the ingest
registry and overlap re-reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.frames import union_all
from tarmac.operators import keys, lake, loads
from tarmac.sources.parts import read_parts, write_parts
from tarmac.sources.tables import read

# Date column that dates each source table's rows (None: the table carries no date).
DATE_COLUMNS = {
    "app_users": "created_at", "bookings": "created_at", "booking_details": "created_at", "payments": "created_at",
    "tickets": "created_at", "crew_leaves": "created_at", "programme_items": "updated_at", "flight_legs": "chocks_off",
    "airline_pax": "flight_date", "ad_insights": "date_start", "festival_calendar": "cal_date", "web_report_rows": None,
}


def raw_snapshot_load(spark: SparkSession, folder: str, tables=("airline_pax", "crew_leaves")) -> DataFrame:
    """Full snapshot of source tables stamped with the run time and source table name."""
    frames = {t: read(spark, folder, t) for t in tables}
    return lake.raw_snapshot(frames).select(
        "_source_table", "_ingested_at", "id", "leave_id", "flight_date", "employee_id", "pax")


def publish_raw_snapshot(spark: SparkSession, folder: str, out: str, tables=("airline_pax", "crew_leaves")) -> dict:
    """Overwrite each raw table with a new stamped version; unreadable files are skipped on
    read and a failed write is retried."""
    from tarmac.sources.sinks import publish
    from tarmac.sources.tables import read_tolerant, table_path
    written = {}
    for t in tables:
        df = read_tolerant(spark, table_path(folder, t))
        if df is None:
            continue
        written[t] = publish(lake.raw_snapshot({t: df}), f"{out.rstrip('/')}/raw_{t}")
    return written


def source_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, first and last timestamp and date-column flag of every source table."""
    frames = {t: read(spark, folder, t) for t in DATE_COLUMNS}
    return lake.table_profile(frames, DATE_COLUMNS)


SOURCE_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{t}' AS table_name, count(*) AS row_count, min({c})::TIMESTAMPTZ AS first_ts, max({c})::TIMESTAMPTZ AS last_ts, "
     f"'YES' AS have_date FROM {t}") if c else
    (f"SELECT '{t}' AS table_name, count(*) AS row_count, NULL::TIMESTAMPTZ AS first_ts, NULL::TIMESTAMPTZ AS last_ts, "
     f"'NO' AS have_date FROM {t}")
    for t, c in DATE_COLUMNS.items())


def table_priority_classes(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Extraction priority of each source table from its size and freshness."""
    return lake.prioritise_tables(source_table_profile(spark, folder), as_of).select(
        "table_name", "row_count", "size_class", "frequency", "priority")


TABLE_PRIORITY_CLASSES_SQL = f"""
WITH p AS ({SOURCE_TABLE_PROFILE_SQL}),
s AS (SELECT *, CASE WHEN row_count = 0 THEN 'EMPTY' WHEN row_count <= 5000 THEN 'SMALL' WHEN row_count < 50000 THEN 'MEDIUM'
                     ELSE 'LARGE' END AS size_class FROM p),
f AS (SELECT *, CASE WHEN CAST(last_ts AS DATE) >= DATE '2025-01-01' - 7 THEN 'RECENT' WHEN size_class = 'EMPTY' THEN 'EMPTY'
                     ELSE 'SLOW' END AS frequency FROM s)
SELECT table_name, row_count, size_class, frequency,
  CASE WHEN size_class IN ('LARGE', 'MEDIUM') AND frequency = 'RECENT' THEN 'HIGH'
       WHEN (size_class = 'SMALL' AND frequency = 'RECENT') OR (size_class = 'MEDIUM' AND frequency <> 'RECENT') THEN 'MEDIUM'
       ELSE 'LOW' END AS priority
FROM f
"""


# Tables of the incremental loads, their capture column and overlap re-read in days.
INCREMENTAL_TABLES = (("bookings", "created_at", 7), ("tickets", "created_at", 7),
                      ("programme_items", "updated_at", 15), ("flight_legs", "chocks_off", 15))


def ingest_registry_update(spark: SparkSession, folder: str, registry: DataFrame | None = None) -> DataFrame:
    """Registry rows for this run: per processed table the last captured timestamp, the
    rows seen and the distinct keys, stamped with the run time; rows of other tables in an
    existing ``registry`` stay, and those replaced are kept as history (``is_current`` false)."""
    run_at = dt.datetime.now(dt.timezone.utc)
    infos = []
    for t, c, days in INCREMENTAL_TABLES:
        df = read(spark, folder, t)
        infos.append(df.agg(F.max(c).alias("last_captured"), F.count(F.lit(1)).alias("row_count"),
                            F.countDistinct("id").alias("distinct_ids")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("capture_column"), F.lit(days).alias("overlap_days"),
            "last_captured", "row_count", "distinct_ids", F.lit(run_at).cast("timestamp").alias("run_at")))
    run = union_all(infos)
    current, replaced = lake.update_registry(registry.filter("is_current").drop("is_current") if registry else None, run)
    current = current.withColumn("is_current", F.lit(True))
    if registry is None:
        return current
    return current.unionByName(replaced.withColumn("is_current", F.lit(False))).unionByName(registry.filter("not is_current"))


def overlap_window_reload(spark: SparkSession, folder: str, registry: DataFrame | None = None) -> DataFrame:
    """Rows to re-read per incremental table: everything from ``overlap_days`` before the
    registry's last captured date.  Without a registry the last captured date is the
    table's own maximum (a restart re-reads the same window, and the keyed merge
    downstream makes that harmless).

    The last captured date is fetched as one value from the small registry on purpose:
    as a literal it becomes a pushed-down Parquet filter, so only the row groups of the
    overlap window are read from a large table.  A joined value would scan it all."""
    reg = registry if registry is not None else ingest_registry_update(spark, folder)
    out = []
    for t, c, days in INCREMENTAL_TABLES:
        if t not in ("programme_items", "flight_legs"):
            continue
        df = read(spark, folder, t)
        last = reg.filter(F.col("table_name") == t).agg(F.max("last_captured")).first()[0]
        w = df.filter(F.col(c) >= F.date_sub(F.to_date(F.lit(last)), days).cast("timestamp"))
        out.append(w.select(F.lit(t).alias("table_name"), "id", F.col(c).alias("captured_ts")))
    return union_all(out)


#: Declared links: table, referenced table, column -> referenced column.
LINKS = (
    ("bookings", "app_users", {"user_id": "id"}),
    ("booking_details", "bookings", {"flight_booking_id": "id"}),
    ("payments", "bookings", {"flight_booking_id": "id"}),
    ("tickets", "bookings", {"flight_booking_id": "id"}),
    ("programme_items", "programme_items", {"parent_id": "id"}),
    ("crew_leaves", "leave_types", {"absence_type": "absence_type", "category_id": "category_id"}),
)
#: Values that stand for no reference: guests have user 0.
NO_REFERENCE = {"user_id": 0}


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing references, orphans, unused keys and the most used key of each declared link."""
    rows = [keys.audit_link(read(spark, folder, child), read(spark, folder, parent), cols, NO_REFERENCE).select(
        F.lit(child).alias("table_with_fk"), F.lit(parent).alias("references_table"),
        F.lit(", ".join(f"{c} -> {k}" for c, k in cols.items())).alias("column_mappings"), "*") for child, parent, cols in LINKS]
    return union_all(rows)


def _link_sql(child: str, parent: str, cols: dict[str, str]) -> str:
    mine, theirs = ", ".join(cols), ", ".join(cols.values())
    linked = " AND ".join([f"{c} IS NOT NULL" for c in cols] + [f"{c} <> {v}" for c, v in NO_REFERENCE.items() if c in cols])
    known = f"({mine}) IN (SELECT ({theirs}) FROM {parent})" if len(cols) > 1 else f"{mine} IN (SELECT {theirs} FROM {parent})"
    return f"""
SELECT '{child}' AS table_with_fk, '{parent}' AS references_table, '{", ".join(f"{c} -> {k}" for c, k in cols.items())}' AS column_mappings,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {child})) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {child}) WHERE NOT ({linked})) AS unlinked_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {child}) WHERE {linked} AND NOT {known}) AS orphan_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {theirs} FROM {parent} EXCEPT SELECT {mine} FROM {child} WHERE {linked})) AS unused_keys,
  (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {child}) WHERE {linked} AND {known} GROUP BY {mine})) AS max_rows_per_key"""


SOURCE_KEY_AUDIT_SQL = "\nUNION ALL".join(_link_sql(*link) for link in LINKS)


def table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of every source table with its key columns, found in the data; null for tables
    without a key of up to two columns."""
    found = [(t, ", ".join(keys.find_key(read(spark, folder, t))) or None) for t in DATE_COLUMNS]
    return source_table_profile(spark, folder).join(spark.createDataFrame(found, "table_name string, key_columns string"), "table_name")


#: Stored tables of the scheduled refresh: key, and the column that tells versions of a row apart.
REFRESHED_TABLES = {
    "bookings": ("id", "updated_at"), "programme_items": ("id", "updated_at"), "flight_legs": ("id", None),
    "crew_leaves": ("leave_id", None), "web_report_rows": (None, None),
}
_RUN = "table_name string, refreshed boolean, rows_read long, inserted long, updated long, row_count long, captured_until date, error string, run_at timestamp"


def refresh_sources(spark: SparkSession, folder: str, home: str, today: dt.date, tables=tuple(REFRESHED_TABLES), recent_days: int = 40) -> DataFrame:
    """Scheduled refresh of the tables stored under ``home`` from the source tables in ``folder``.

    Tables with rows of the last ``recent_days`` days, and those that store nothing yet, are due.
    Each table's state goes to the run registry ``home/registry``, which keeps the rows of tables
    that this run leaves out.  A table that fails keeps its stored rows, its error is recorded, and
    the run goes on.  Returns the registry's rows of ``tables``."""
    stored = {t: df for t in tables if (df := read_parts(spark, f"{home}/{t}")) is not None and DATE_COLUMNS[t]}
    due = set(tables) - set(stored)
    if stored:
        due |= {r["table_name"] for r in lake.select_due_tables(lake.table_profile(stored, DATE_COLUMNS), today, recent_days).collect()}
    run = []
    for t in tables:
        done, error = {"rows_read": 0, "inserted": 0, "updated": 0}, None
        if t in due:
            try:
                key, version = REFRESHED_TABLES[t]
                done = loads.refresh(read(spark, folder, t), f"{home}/{t}", key, DATE_COLUMNS[t], version)
            except Exception as exc:  # one table's failure must not keep the others from being refreshed
                error = str(exc).split("\n")[0]
        now = read_parts(spark, f"{home}/{t}")
        rows, last = (0, None) if now is None else now.agg(F.count(F.lit(1)), F.to_date(F.max(DATE_COLUMNS[t])) if DATE_COLUMNS[t] else F.lit(None)).first()
        run.append((t, t in due and error is None, *done.values(), rows, last, error, dt.datetime.now(dt.timezone.utc)))
    write_parts(spark.createDataFrame(run, _RUN), f"{home}/registry", F.col("table_name"), keep="others")
    return read_parts(spark, f"{home}/registry", tables)
