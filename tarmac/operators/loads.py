"""Load steps: what the incremental operators find is written to tables that keep a ledger.

Each step can run again after a stop or with the same batch and leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage, join_on_keys, latest_by
from tarmac.operators import lake
from tarmac.sources.parts import read_parts, write_parts


def append_new(incoming: DataFrame, path: str, key: str = "id", ts_col: str = "created_at", years=None) -> dict:
    """Append the rows whose key isn't stored yet, by year of ``ts_col``.  Returns the number of
    rows appended and their first and last time."""
    stored = read_parts(incoming.sparkSession, path)
    new = lake.incremental_append(incoming, incoming.limit(0) if stored is None else stored, key, ts_col, years)
    seen = Observation()
    new = new.observe(seen, F.count(F.lit(1)).alias("rows"), F.min(ts_col).alias("first"), F.max(ts_col).alias("last"))
    new = cut_lineage(new)
    if seen.get["rows"]:
        write_parts(new, path, F.col("year"), keep="all")
    return seen.get


def capture_new(batch: DataFrame, path: str, keys) -> int:
    """Append the rows whose hash of ``keys`` was never captured; returns their number."""
    history = read_parts(batch.sparkSession, path)
    new = cut_lineage(lake.cdc_append(batch, history, keys))
    rows = new.count()
    if rows:
        write_parts(new, path, F.substring("row_hash", 1, 1), keep="all")
    return rows


def merge_rows(batch: DataFrame, path: str, keys, version_col: str | None = None, buckets: int = 64) -> dict[str, int]:
    """Merge ``batch`` by ``keys``: new keys are added, stored rows with other values replaced.

    With a ``version_col`` the latest version wins, stored ones included, so late deliveries of old
    versions change nothing.  The table is kept in buckets of keys; only buckets with a change are
    written, and nothing is if there is none.  Returns the numbers of ``new`` and ``updated`` rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # up to ``buckets`` numbers
    if not touched:
        return {"new": 0, "updated": 0}
    stored = read_parts(batch.sparkSession, path, touched)
    if stored is None:
        rows = latest_by(batch, keys, [version_col]) if version_col else batch.dropDuplicates(keys)
        rows = cut_lineage(rows)
        write_parts(rows, path, bucket, keep="all")
        return {"new": rows.count(), "updated": 0}
    batch = batch.select(*stored.columns)
    merged = cut_lineage(lake.scd1_merge(batch.unionByName(stored) if version_col else batch, stored, keys, version_col or "")
                         .withColumn("_bucket", bucket))
    changes = merged.filter("change_kind != 'unchanged'").groupBy("_bucket", "change_kind").count().collect()
    if changes:
        changed = merged.filter(F.col("_bucket").isin(sorted({r["_bucket"] for r in changes})))
        write_parts(changed.drop("change_kind", "_bucket"), path, bucket, keep="others")
    return {kind: sum(r["count"] for r in changes if r["change_kind"] == kind) for kind in ("new", "updated")}


def append_snapshots(snapshots: DataFrame, path: str, keys, as_of: str = "as_of") -> int:
    """Append the rows whose combination of ``keys`` isn't stored from any date; returns their number.

    Snapshots of several dates can come in one run: each combination is added at its first date, as
    runs date by date would do."""
    stored = read_parts(snapshots.sparkSession, path)
    new = latest_by(snapshots, keys, [as_of], ascending=True)
    if stored is not None:
        new = join_on_keys(new, stored.select(*keys), keys, "left_anti")
    new = cut_lineage(new)
    rows = new.count()
    if rows:
        write_parts(new, path, F.col(as_of), keep="all")
    return rows


def refresh(source: DataFrame, path: str, key: str | None, date_col: str | None, version_col: str | None = None, overlap_days: int = 15) -> dict:
    """Bring a stored table up to date: source rows dated from ``overlap_days`` before the latest stored
    date on are merged by ``key``.  A table without key is replaced.  Returns the rows read, and the
    keys inserted and updated."""
    if key is None:
        write_parts(source, path, F.lit("all"), keep="none")
        return {"rows_read": source.count(), "inserted": None, "updated": None}
    stored = read_parts(source.sparkSession, path)
    last = None if stored is None else stored.agg(F.max(date_col)).first()[0]
    late = source if last is None else lake.overlap_window(source, date_col, last, overlap_days)
    changes = merge_rows(late, path, key, version_col)
    return {"rows_read": late.count(), "inserted": changes["new"], "updated": changes["updated"]}
