"""Jobs without a SQL statement of their result: each runs on the small tables and on the
copy with nulls, repeated rows and repeated keys, returns uniquely named columns, holds one
row per its grain, and keeps the arithmetic it promises."""

import importlib
import pkgutil

import pytest
from pyspark.sql import functions as F

import tarmac.plans
from support import data_dir

# Output grain of each job: the columns that identify one row (None: no grain promised).
GRAIN = {
    "abandoned_retry_recovery": ["booking_date", "failed_stage", "similarity"],
    "ad_status_agreement": ["ad_id"],
    "crew_clearance_levels": ["employee_id"],
    "department_structure": ["employee_id"],
    "festival_windows": None,
    "footer_click_attribution": ["report_date", "title"],
    "gateway_commission": ["flight_booking_id", "sector", "currency", "class_id", "gateway"],
    "guest_repeat_identifier": ["id"],
    "ingest_registry_update": ["table_name"],
    "leave_roster_assignment": None,
    "nationality_country_name": ["id"],
    "overlap_window_reload": None,
    "raw_snapshot_load": None,
    "rfm_segment_history": ["as_of", "identifier", "currency"],
    "sales_overview_mart": None,
    "station_sector_bridge": ["ops_sector_id"],
    "training_catalogue_match": None,
    "training_follow_on": ["leave_id"],
}


def _job(name):
    for m in pkgutil.iter_modules(tarmac.plans.__path__):
        mod = importlib.import_module(f"tarmac.plans.{m.name}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(GRAIN))
def test_job_runs_with_its_grain(spark, name, folder):
    df = _job(name)(spark, data_dir(folder))
    assert df.columns and len(set(df.columns)) == len(df.columns)
    n = df.count()
    keys = GRAIN[name]
    if keys and n:
        assert df.select(*keys).distinct().count() == n, f"{name}@{folder}: repeated {keys}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovery_counts_are_consistent(spark, folder):
    df = _job("abandoned_retry_recovery")(spark, data_dir(folder))
    bad = df.filter((F.col("recovered_bookings") > F.col("failed_bookings")) | (F.col("recovered_bookings") < 0)
                    | (F.abs(F.col("recovery_rate") - F.round(F.col("recovered_bookings") / F.col("failed_bookings"), 4))
                       > 0.01))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_commission_arithmetic(spark, folder):
    df = _job("gateway_commission")(spark, data_dir(folder))
    bad = df.filter((F.col("commission_pct") < 0) | (F.abs(
        F.col("after_commission") - F.col("pre_commission") * (1 - F.col("commission_pct") / 100)) > 0.01))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_country_names_cover_every_distinct_ticket(spark, folder):
    path = data_dir(folder)
    df = _job("nationality_country_name")(spark, path)
    tickets = spark.read.parquet(f"{path}/tickets.parquet").select("id").distinct().count()
    assert df.count() == tickets
