"""Load steps on their first run, a rerun, an empty and an unchanged batch, and tables in parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tarmac.operators import loads, rfm
from tarmac.plans import commerce
from tarmac.plans import lake as lake_jobs
from tarmac.sources.parts import ledger, read_parts, write_parts

#: Made up rows: id, day of January 2024, version, value.
ROWS = [(i, 1 + i % 9, 1, f"v{i}") for i in range(200)]


def frame(spark, rows):
    df = spark.createDataFrame(rows, "id long, day int, version int, value string")
    return df.withColumn("created_at", F.make_timestamp(F.lit(2023) + F.col("id") % 2, F.lit(1), F.col("day"), F.lit(0), F.lit(0), F.lit(0)))


LOADS = {
    "append": lambda df, path: loads.append_new(df, path)["rows"],
    "capture": lambda df, path: loads.capture_new(df, path, ["id", "value"]),
    "merge": lambda df, path: sum(loads.merge_rows(df, path, "id", "version", buckets=8).values()),
    "upsert": lambda df, path: sum(loads.merge_rows(df, path, "id", buckets=8).values()),
}


@pytest.mark.parametrize("name", LOADS)
def test_first_run_rerun_empty_and_unchanged_batches(spark, tmp_path, name):
    load, path, full = LOADS[name], str(tmp_path), frame(spark, ROWS)
    assert load(full.filter("false"), path) == 0 and read_parts(spark, path) is None
    assert load(full.unionByName(full.limit(5)), path) == 200
    before = ledger(spark, path)
    assert [load(df, path) for df in (full, full.filter("false"), full.filter("id < 9"))] == [0, 0, 0]
    assert ledger(spark, path) == before  # nothing was written
    more = frame(spark, [(3, 4, 2, "changed"), (900, 1, 1, "new")])
    assert load(more, path) == (1 if name == "append" else 2) and load(more, path) == 0
    assert read_parts(spark, path).count() == (202 if name == "capture" else 201)


def test_appended_rows_are_reported_and_kept_by_year(spark, tmp_path):
    got = loads.append_new(frame(spark, ROWS), str(tmp_path), years=[2024])
    assert (got["rows"], got["first"].isoformat()[:10], got["last"].isoformat()[:10]) == (100, "2024-01-01", "2024-01-09")
    assert {r.part for r in ledger(spark, str(tmp_path)) if r.folder} == {"2024"}


def test_a_merge_writes_only_buckets_with_a_change(spark, tmp_path):
    path = str(tmp_path)
    loads.merge_rows(frame(spark, ROWS), path, "id", "version", buckets=8)
    before = {r.part: r.folder for r in ledger(spark, path) if r.folder}
    assert loads.merge_rows(frame(spark, [(7, 1, 0, "late old version")]), path, "id", "version", buckets=8) == {"new": 0, "updated": 0}
    assert loads.merge_rows(frame(spark, [(7, 1, 2, "later"), (8, 9, 1, "v8")]), path, "id", "version", buckets=8) == {"new": 0, "updated": 1}
    after = {r.part: r.folder for r in ledger(spark, path) if r.folder}
    assert len(before) == 8 and sum(before[p] != after[p] for p in before) == 1
    assert {r["value"] for r in read_parts(spark, path).filter("id in (7, 8)").collect()} == {"later", "v8"}


def test_parts_keep_any_text_apart_and_large_ones_have_several_files(spark, tmp_path):
    names = ["AAA-BBB", "aaa-bbb", "AAA-BBB ", "", None, "null", "2024-01-01", "007", "a/b=%20", "Ä東"]
    df = spark.range(0, 60_000, numPartitions=6).select(F.xxhash64("id").alias("x"), F.when(F.col("id") > 99, F.lit("hot")).otherwise(
        F.get(F.array(*[F.lit(n) for n in names]), (F.col("id") % 10).cast("int"))).alias("sector"))
    path, conf = str(tmp_path), {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.adaptive.coalescePartitions.enabled": "true"}
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        for _ in range(2):
            write_parts(df, path, F.col("sector"), keep="none")
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert read_parts(spark, path).count() == 60_000
    assert sorted(r.part or "-" for r in ledger(spark, path) if r.folder) == sorted([n or ("-" if n is None else "") or "-" for n in names] + ["hot"])
    assert all({r[0] for r in read_parts(spark, path, [n]).select("sector").distinct().collect()} == {n} for n in names)
    assert len(read_parts(spark, path, ["hot"]).inputFiles()) > 1


def test_a_batch_with_a_name_is_written_once(spark, tmp_path):
    df, path = frame(spark, ROWS), str(tmp_path)
    assert [write_parts(df, path, F.col("day"), "all", batch=b) for b in ("monday", "monday", "tuesday")] == [True, False, True]
    assert read_parts(spark, path).count() == 400


def test_sector_sales_are_replaced_on_a_rerun(spark, tmp_path):
    out, folder = str(tmp_path), data_dir("sf0.001")
    first = commerce.sector_partitioned_sales(spark, folder, out).count()
    assert commerce.sector_partitioned_sales(spark, folder, out).count() == first
    sectors = [r[0] for r in read_parts(spark, out).select("sector").distinct().collect()]
    assert sorted(r.part for r in ledger(spark, out) if r.folder) == sorted(sectors)


def test_snapshots_are_stored_once_whether_months_come_alone_or_together(spark, tmp_path):
    keys = ["identifier", "currency", "rfm_score", "revenue"]
    months = [dt.date(2024, m, 28) for m in range(1, 5)]
    # made up: "back" returns to an earlier score with unchanged revenue, "none" has no identifier
    scores = {"back": ["111", "222", "111", "111"], "same": ["555"] * 4, "up": ["111", "111", "333", "444"], None: ["111"] * 4}
    rows = [(d, who, "NPR", s, 10.0) for who, all_ in scores.items() for d, s in zip(months, all_)]
    df = spark.createDataFrame(rows, "as_of date, identifier string, currency string, rfm_score string, revenue double")
    alone, together = str(tmp_path / "alone"), str(tmp_path / "together")
    assert [loads.append_snapshots(df.filter(F.col("as_of") == d), alone, keys) for d in months] == [4, 1, 1, 1]
    assert [loads.append_snapshots(df, together, keys) for _ in range(2)] == [7, 0]
    stored = [{tuple(r) for r in read_parts(spark, p).select(*df.columns).collect()} for p in (alone, together)]
    assert stored[0] == stored[1]
    marks = {(r["identifier"], r["as_of"].month): (r["changed"], r["changed_this_month"], r["is_current"])
             for r in rfm.snapshot_changes(read_parts(spark, alone)).collect()}
    assert marks == {("back", 1): (False, False, False), ("back", 2): (True, False, True), ("same", 1): (False, False, True), (None, 1): (False, False, True),
                     ("up", 1): (False, False, False), ("up", 3): (True, False, False), ("up", 4): (True, True, True)}


def test_refresh_goes_on_after_a_failure_and_a_rerun_changes_nothing(spark, tmp_path):
    day, home = dt.date(2025, 1, 1), str(tmp_path / "stored")
    tables = {"crew_leaves": "leave_id", "flight_legs": "id"}  # no bookings table in the source: that one fails
    for t, key in tables.items():
        frame(spark, ROWS).select(F.col("id").alias(key), F.timestamp_seconds(F.lit(1_735_000_000) - F.col("id") * 86_400).alias("created_at")).withColumn(
            "chocks_off", F.col("created_at")).write.parquet(str(tmp_path / f"{t}.parquet"))
    run = lambda names: {r["table_name"]: r for r in lake_jobs.refresh_sources(spark, str(tmp_path), home, day, names).collect()}
    first = run(("bookings", "crew_leaves"))
    assert not first["bookings"]["refreshed"] and "PATH_NOT_FOUND" in first["bookings"]["error"]
    assert first["crew_leaves"][1:6] == (True, 200, 200, 0, 200)
    again = run(("crew_leaves", "flight_legs"))
    assert again["crew_leaves"][1:6] == (True, 16, 0, 0, 200) and again["flight_legs"]["inserted"] == 200
    assert read_parts(spark, f"{home}/registry").count() == 3
    later = lake_jobs.refresh_sources(spark, str(tmp_path), home, dt.date(2025, 6, 1), ("flight_legs",)).first()
    assert later[1:6] == (False, 0, 0, 0, 200)
