"""Streaming jobs.

Sources are read with ``readStream`` (a folder, or a glob of files, of Parquet).  Runs use
``availableNow`` triggers, so a job processes what has arrived and stops; its checkpoint and
sink live under the shared folder (``tarmac.session.shared_dir``) in a place derived from
the job and source, so running the job again resumes from the checkpoint instead of
starting over.

Rows count whenever they arrive:

* **Appends** (ticket de-duplication) compare each micro-batch with the stored days it touches.
* **Exact counts** (windowed demand and revenue): each micro-batch,
  inside ``foreachBatch``, drops ids already seen in earlier batches (anti join against the
  stored ids of the days it touches), records its new ids under its batch number and appends its
  window count deltas under the same number.  A replayed batch overwrites only its own folders, so
  counts are never doubled, and a row is counted whenever it arrives.  Windows are
  ``F.window`` tumbling or sliding windows over event time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.loads import merge_rows
from tarmac.session import shared_dir
from tarmac.sources.parts import read_parts
from tarmac.sources.tables import table_path


def source_glob(folder: str, name: str) -> str:
    """Stream path of a table: matches both a single Parquet file and a folder of files."""
    return table_path(folder, name) + "*"


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    tag = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tarmac_streams/{job}/{tag}"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def event_day(ts_col: str) -> Column:
    """Day that a row is stored under; rows without a time share one."""
    return F.coalesce(F.to_date(ts_col), F.lit("1970-01-01").cast("date"))


def without_seen(rows: DataFrame, stored: DataFrame, id_col: str) -> DataFrame:
    """``rows`` whose id isn't stored under one of their days; other days aren't read."""
    days = [r[0] for r in rows.select("day").distinct().collect()]
    return rows.join(stored.filter(F.col("day").isin(days)).select(id_col), id_col, "left_anti")


def exact_window_counts(stream: DataFrame, base: str, id_col: str, ts_col: str, key_col: str,
                        window: str, slide: str | None = None, sums=(), trigger_once: bool = True) -> None:
    """Run ``stream`` to the end of the available input, appending per-batch window deltas
    (row count and sums of ``sums`` columns per key and window) under ``base``.

    Copies of a row share its event time, so seen ids are stored by day and a batch reads only the
    days that it has rows of."""
    spark = stream.sparkSession
    seen_dir, delta_dir = f"{base}/seen", f"{base}/deltas"

    schema = T.StructType([*stream.select(id_col, ts_col, key_col, *sums).schema, T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
    seen = spark.read.schema(schema).option("basePath", seen_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(id_col, ts_col, key_col, *sums).dropDuplicates([id_col]).withColumn("day", event_day(ts_col))
        if _exists(spark, seen_dir):
            rows = without_seen(rows, seen.parquet(seen_dir).filter(F.col("batch") < batch_id), id_col)
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{seen_dir}/batch={batch_id}")
        new = seen.parquet(f"{seen_dir}/batch={batch_id}")
        w = F.window(ts_col, window, slide) if slide else F.window(ts_col, window)
        d = new.groupBy(F.col(key_col), w.alias("w")).agg(F.count(F.lit(1)).alias("n"),
                                                          *[F.sum(c).alias(f"sum_{c}") for c in sums])
        d.select(key_col, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n",
                 *[f"sum_{c}" for c in sums]).write.mode("overwrite").parquet(f"{delta_dir}/batch={batch_id}")

    q = (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_window_totals(spark: SparkSession, base: str, key_col: str, sums=()) -> DataFrame:
    d = spark.read.option("basePath", f"{base}/deltas").parquet(f"{base}/deltas")
    return d.groupBy(key_col, "window_start", "window_end").agg(
        F.sum("n").alias("n"), *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in sums])


def streaming_sector_demand(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Booking-detail signals per sector in sliding 15-minute windows advancing each minute,
    every signal counted however late it arrives."""
    src = source_glob(folder, "booking_details")
    base = run_dir(spark, "sector_demand", src)
    exact_window_counts(read_stream(spark, src, max_files), base, "id", "created_at", "sector_pair",
                        "15 minutes", "1 minute")
    t = read_window_totals(spark, base, "sector_pair")
    return t.select("sector_pair", "window_start", "window_end", F.col("n").alias("signals"))


STREAMING_SECTOR_DEMAND_SQL = """
SELECT sector_pair, date_trunc('minute', created_at) - to_minutes(k) AS window_start,
  date_trunc('minute', created_at) - to_minutes(k) + INTERVAL 15 MINUTE AS window_end, count(*) AS signals
FROM (SELECT DISTINCT * FROM booking_details), range(15) r(k)
GROUP BY 1, 2, 3
"""


def streaming_hourly_sector_revenue(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Ticket revenue and tickets per sector in tumbling UTC hours of ticket time, every
    ticket counted however late it arrives."""
    src = source_glob(folder, "tickets")
    base = run_dir(spark, "hourly_sector_revenue", src)
    exact_window_counts(read_stream(spark, src, max_files), base, "id", "created_at", "sector", "1 hour",
                        sums=("netfare",))
    t = read_window_totals(spark, base, "sector", sums=("netfare",))
    return t.select("sector", "window_start", F.col("n").alias("tickets"),
                    F.round("sum_netfare", 2).alias("revenue"))


STREAMING_HOURLY_SECTOR_REVENUE_SQL = """
SELECT sector, date_trunc('hour', created_at) AS window_start, count(DISTINCT id) AS tickets, round(sum(netfare), 2) AS revenue
FROM (SELECT DISTINCT * FROM tickets) GROUP BY 1, 2
"""

TICKET_COLS = ("id", "flight_booking_id", "ticket_no", "sector", "netfare", "created_at")


def stream_ticket_dedup_append(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Tickets appended from a stream, each id once, however late it or a copy of it arrives.

    Copies share their creation time, so a batch is compared only with the stored days it has
    tickets of.  Each batch has its own folder, which a replay overwrites."""
    src = source_glob(folder, "tickets")
    base = run_dir(spark, "ticket_dedup", src)
    s = read_stream(spark, src, max_files).select(*TICKET_COLS)
    sink = f"{base}/sink"
    reader = spark.read.schema(T.StructType([*s.schema, T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())]))

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["id"]).withColumn("day", event_day("created_at"))
        if _exists(spark, sink):
            rows = without_seen(rows, reader.option("basePath", sink).parquet(sink).filter(F.col("batch") < batch_id), "id")
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{sink}/batch={batch_id}")

    q = (s.writeStream.foreachBatch(append).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return reader.option("basePath", sink).parquet(sink).select(*TICKET_COLS)


STREAM_TICKET_DEDUP_APPEND_SQL = """
SELECT DISTINCT id, flight_booking_id, ticket_no, sector, netfare, created_at FROM tickets
"""

PROGRAMME_COLS = ("id", "item_type", "flight_number", "programme_date", "etd", "status", "updated_at")


def stream_programme_upsert(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Programme table kept current from a stream of re-delivered item versions.

    Each batch is merged into the buckets of ids that it touches; merging it again changes nothing."""
    src = source_glob(folder, "programme_items")
    base = run_dir(spark, "programme_upsert", src)
    target = f"{base}/table"
    s = read_stream(spark, src, max_files)
    q = (s.writeStream.foreachBatch(lambda b, _i: merge_rows(b, target, "id", "updated_at"))
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return read_parts(spark, target).select(*PROGRAMME_COLS)


STREAM_PROGRAMME_UPSERT_SQL = """
SELECT id, item_type, flight_number, programme_date, etd, status, updated_at FROM programme_items
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""
