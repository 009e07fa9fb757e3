"""Streaming jobs equal their batch statements, including on a source split over several
files delivered out of time order, and a restart adds nothing."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tarmac.streaming import streams

JOBS = ["streaming_sector_demand", "streaming_hourly_sector_revenue", "stream_ticket_dedup_append",
        "stream_programme_upsert"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(streams, name)(spark, path)
    cols, expected = rows_of_duck(duck(path), getattr(streams, name.upper() + "_SQL"))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected, name)
    again = getattr(streams, name)(spark, path)
    assert again.count() == df.count()


def _split_out_of_order(spark, folder, table, ts, tmp):
    """The table as several files, the newest rows delivered first and the oldest last."""
    out = os.path.join(tmp, f"{table}.parquet")
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    df.withColumn("_part", F.ntile(4).over(Window.orderBy(F.col(ts).desc()))) \
      .repartition(4, "_part").sortWithinPartitions("_part").drop("_part").write.parquet(out)
    return tmp


@pytest.mark.parametrize("name,table,ts", [("streaming_sector_demand", "booking_details", "created_at"),
                                           ("streaming_hourly_sector_revenue", "tickets", "created_at"),
                                           ("stream_ticket_dedup_append", "tickets", "created_at"),
                                           ("stream_programme_upsert", "programme_items", "updated_at")])
def test_late_files_counted(spark, name, table, ts):
    folder = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="tarmac-stream-", dir="/tmp")
    _split_out_of_order(spark, folder, table, ts, tmp)
    con = duck(folder)
    df = getattr(streams, name)(spark, tmp, max_files=1)
    cols, expected = rows_of_duck(con, getattr(streams, name.upper() + "_SQL"))
    assert_same_rows(rows_of_spark(df), expected, name)
