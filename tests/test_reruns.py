"""Merges, registries and stream state behave alike when a job runs again."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from support import data_dir
from tarmac.functions.json_leaves import _leaves
from tarmac.operators import calendar, flight_ops, lake
from tarmac.plans import ads, recovery, rfm
from tarmac.plans import lake as lake_jobs
from tarmac.session import shared_dir
from tarmac.sources.sinks import read_current


def test_ad_actions_stay_the_same_on_reruns(spark, tmp_path):
    counts = []
    for _ in range(3):
        ads.publish_ad_actions(spark, data_dir("sf0.001"), str(tmp_path))
        counts.append([read_current(spark, f"{tmp_path}/{t}").count() for t in ("insights", "actions")])
    assert counts[0] == counts[1] == counts[2]


def test_null_key_parts_match_each_other(spark):
    old = spark.createDataFrame([(1, None, "a"), (2, "x", "b")], "id long, part string, value string")
    new = spark.createDataFrame([(1, None, "c"), (3, None, "d")], "id long, part string, value string")
    merged = {tuple(r) for r in lake.scd1_merge(new, old, ["id", "part"]).collect()}
    assert merged == {(1, None, "c", "updated"), (2, "x", "b", "unchanged"), (3, None, "d", "new")}
    assert {tuple(r) for r in lake.upsert(new, old, ["id", "part"]).collect()} == {(1, None, "c"), (2, "x", "b"), (3, None, "d")}


def test_registry_keeps_replaced_rows(spark):
    first = lake_jobs.ingest_registry_update(spark, data_dir("sf0.001"))
    third = lake_jobs.ingest_registry_update(spark, data_dir("sf0.001"), lake_jobs.ingest_registry_update(spark, data_dir("sf0.001"), first))
    assert third.filter("is_current").count() == 4 and third.filter("not is_current").count() == 8


def test_shared_folder_is_the_same_in_each_session():
    for own in ("a1", "b2"):  # Spark adds a new folder name in each session
        context = SimpleNamespace(getCheckpointDir=lambda own=own: f"/configured/folder/{own}")
        assert shared_dir(SimpleNamespace(conf={"spark.checkpoint.dir": "/configured/folder/"}, sparkContext=context)) == "/configured/folder"


def test_json_leaves_refuse_constants_and_replace_lone_surrogates():
    assert _leaves('{"a": NaN}') == []  # made-up broken documents
    assert _leaves('{"a": "x\\ud800"}') == [{"path": "a", "value": "x?"}]


def test_festival_windows_reach_back_and_forward_as_configured(spark):
    days = spark.range(60).select(F.date_add(F.lit("2024-03-01").cast("date"), F.col("id").cast("int")).alias("cal_date"),
                                  F.when(F.col("id") == 30, "Harvest Moon Fest").alias("event_name"), F.lit(1).alias("lunar_day"), F.lit(0).alias("is_public_holiday"))
    got = [r["days_from_festival"] for r in calendar.festival_windows(days).filter("festival is not null").orderBy("cal_date").collect()]
    assert got == list(range(-10, 6))


def test_follow_on_training_is_compared_with_the_expiry(spark):
    day = lambda m, d=1: dt.date(2024, m, d)
    rows = [(1, 7, "training", 3, day(1), day(1, 2), day(6)), (2, 7, "training", 3, day(5), day(5, 2), day(8)),
            (3, 7, "training", 3, day(9), day(9, 2), None), (4, 8, "training", 3, day(1), day(1), day(6))]
    df = spark.createDataFrame(rows, "leave_id long, employee_id long, absence_type string, category_id int, start_date date, end_date date, expire_date date")
    got = {r["leave_id"]: (r["next_leave_id"], r["follow_on"]) for r in flight_ops.training_follow_on(df).collect()}
    assert got == {1: (2, "Earlier"), 2: (3, "Later"), 3: (None, "Not Occured Yet")}


def test_reports_are_written_as_separate_tables(spark, tmp_path):
    folder, read = data_dir("sf0.001"), lambda path: spark.read.parquet(path)
    paths = rfm.publish_segment_sectors(spark, folder, f"{tmp_path}/segments")
    assert read(paths["customers"]).count() == rfm.rfm_quintile_scores(spark, folder).count()
    assert read(paths["sectors"]).count() == rfm.customer_sector_preference(spark, folder).count()
    day = recovery.abandoned_booking_followup(spark, folder).agg(F.max("booking_date")).first()[0]
    paths = recovery.publish_booking_followup(spark, folder, f"{tmp_path}/bookings", day)
    written = [read(paths[name]) for name in ("traceable", "untraceable")]
    assert sum(w.count() for w in written) == recovery.abandoned_booking_followup(spark, folder).filter(F.col("booking_date") == F.lit(day)).count() > 0
    paths = ads.publish_ad_awareness(spark, folder, f"{tmp_path}/ads")
    assert {r[0] for r in read(paths["recallers"]).select("objective").distinct().collect()} == {"OUTCOME_AWARENESS"}
    assert not read(paths["actions"]).filter("objective like '%SALES%'").count()
