"""Lake maintenance operators: raw snapshots, incremental append, hash-based change capture,
keyed SCD1 merge, upsert, overlap windows, the ingest registry and table profiling."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import keyed_hash
from tarmac.functions.frames import (cast_to_schema, clean_strings, latest_by, normalise_names,
                                     union_all)


def raw_snapshot(frames: dict, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Stamp every row of each named frame with ``_source_table`` and one ``_ingested_at``
    for the whole run, normalise column names, and union the frames by name."""
    ts = ingested_at or dt.datetime.now(dt.timezone.utc)
    stamped = []
    for name, df in frames.items():
        df = normalise_names(df)
        stamped.append(df.select(F.lit(name).alias("_source_table"),
                                 F.lit(ts).cast("timestamp").alias("_ingested_at"), *df.columns))
    return union_all(stamped)


def incremental_append(incoming: DataFrame, stored: DataFrame, key: str = "id", ts_col: str = "created_at",
                       years=None, partition_col: str = "year") -> DataFrame:
    """Rows of ``incoming`` to append to ``stored``: placeholder texts nulled, cast and ordered
    to the stored schema, limited to ``years`` of ``ts_col``, one row per key, and only keys
    not stored yet (anti join, so a rerun after a stop appends nothing twice)."""
    target_schema = T.StructType([f for f in stored.schema.fields if f.name != partition_col])
    inc = cast_to_schema(clean_strings(incoming), target_schema)
    if years is not None:
        inc = inc.filter(F.year(ts_col).isin(*list(years)))
    inc = latest_by(inc, key, [ts_col])
    new = inc.join(stored.select(key), key, "left_anti")
    return new.withColumn(partition_col, F.year(ts_col))


def capture_hash(df: DataFrame, keys) -> DataFrame:
    return df.withColumn("row_hash", keyed_hash(*keys))


def cdc_append(batch: DataFrame, history: DataFrame | None, keys) -> DataFrame:
    """Insert-only change capture: the batch rows whose key hash was never captured, one row
    per hash.  With no history the whole batch (one row per hash) is the first load."""
    b = capture_hash(batch, keys).dropDuplicates(["row_hash"])
    if history is None:
        return b
    seen = history.select("row_hash")
    return b.join(seen, "row_hash", "left_anti")


def scd1_merge(incoming: DataFrame, existing: DataFrame, keys, order_col: str = "updated_at") -> DataFrame:
    """Keyed SCD type 1 merge with a ``change_kind`` of new / updated / unchanged.

    The latest incoming version per key (by ``order_col``) replaces the stored row when any
    column differs (null-safe comparison); keys only stored are kept; keys only incoming are
    new.  One full outer join on the keys, no set difference over whole rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = [c for c in existing.columns if c != "change_kind"]
    inc = incoming.select(*cols)
    if order_col in cols:
        inc = latest_by(inc, keys, [order_col])
    else:
        inc = inc.dropDuplicates(keys)
    e = existing.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in cols if c not in keys], F.lit(True).alias("_in_e"))
    i = inc.select(*keys, *[F.col(c).alias(f"_i_{c}") for c in cols if c not in keys], F.lit(True).alias("_in_i"))
    e = e.withColumnsRenamed({k: f"_e_{k}" for k in keys})
    i = i.withColumnsRenamed({k: f"_i_{k}" for k in keys})
    # null key parts match each other, so a rerun finds the rows it stored
    j = e.join(i, reduce(and_, [F.col(f"_e_{k}").eqNullSafe(F.col(f"_i_{k}")) for k in keys]), "full_outer")
    same = F.lit(True)
    for c in cols:
        if c not in keys:
            same = same & F.col(f"_e_{c}").eqNullSafe(F.col(f"_i_{c}"))
    kind = (F.when(F.col("_in_e").isNull(), "new").when(F.col("_in_i").isNull(), "unchanged")
            .when(same, "unchanged").otherwise("updated"))
    j = j.withColumn("change_kind", kind)
    take_i = F.col("change_kind").isin("new", "updated")
    out = [F.coalesce(f"_e_{k}", f"_i_{k}").alias(k) for k in keys] + [F.when(take_i, F.col(f"_i_{c}")).otherwise(F.col(f"_e_{c}")).alias(c)
                                      for c in cols if c not in keys]
    return j.select(*out, "change_kind").select(*cols, "change_kind")


def upsert(source: DataFrame, target: DataFrame | None, match_cols) -> DataFrame:
    """MERGE semantics: matched rows take every source value, unmatched source rows are
    inserted, unmatched target rows stay; no target means the source is the first version."""
    match_cols = [match_cols] if isinstance(match_cols, str) else list(match_cols)
    if target is None:
        return source
    cols = target.columns
    s = source.select(*cols)
    matched = s.select(*[F.col(k).alias(f"_s_{k}") for k in match_cols])
    kept = target.join(matched, reduce(and_, [target[k].eqNullSafe(matched[f"_s_{k}"]) for k in match_cols]), "left_anti")
    return kept.unionByName(s)


def overlap_window(df: DataFrame, ts_col: str, last_captured, days: int) -> DataFrame:
    """Rows from ``days`` before the last captured date on, so late updates are re-read."""
    start = F.date_sub(F.to_date(F.lit(last_captured)), days)
    return df.filter(F.col(ts_col) >= start.cast("timestamp"))


def update_registry(registry: DataFrame | None, run_info: DataFrame, key: str = "table_name"):
    """Replace this run's tables in the registry and keep the others; the replaced rows are
    returned as history.  Returns (registry, history_rows)."""
    if registry is None:
        return run_info, None
    kept = registry.join(run_info.select(key), key, "left_anti")
    replaced = registry.join(run_info.select(key), key, "left_semi")
    return kept.unionByName(run_info, allowMissingColumns=True), replaced


def table_profile(frames: dict, date_cols: dict) -> DataFrame:
    """One row per table: rows, first and last timestamp of its date column, and whether it
    has one.  Each table is one partial aggregate; the profile is their union."""
    rows = []
    for name, df in frames.items():
        c = date_cols.get(name)
        if c:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.min(F.col(c).cast("timestamp")).alias("first_ts"),
                         F.max(F.col(c).cast("timestamp")).alias("last_ts"))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("timestamp").alias("first_ts"),
                         F.lit(None).cast("timestamp").alias("last_ts"))
        rows.append(agg.select(F.lit(name).alias("table_name"), "row_count", "first_ts", "last_ts",
                               F.lit("YES" if c else "NO").alias("have_date")))
    return union_all(rows)


def prioritise_tables(profile: DataFrame, as_of: dt.date, small: int = 5000, medium: int = 50000,
                      recent_days: int = 7) -> DataFrame:
    n = F.col("row_count")
    size = (F.when(n == 0, "EMPTY").when(n <= small, "SMALL").when(n < medium, "MEDIUM").otherwise("LARGE"))
    p = profile.withColumn("size_class", size)
    recent = F.to_date("last_ts") >= F.date_sub(F.lit(as_of), recent_days)
    freq = (F.when(recent, "RECENT").when(F.col("size_class") == "EMPTY", "EMPTY").otherwise("SLOW"))
    p = p.withColumn("frequency", F.coalesce(freq, F.lit("SLOW")))
    sc, fr = F.col("size_class"), F.col("frequency")
    prio = (F.when(sc.isin("LARGE", "MEDIUM") & (fr == "RECENT"), "HIGH")
            .when(((sc == "SMALL") & (fr == "RECENT")) | ((sc == "MEDIUM") & (fr != "RECENT")), "MEDIUM")
            .otherwise("LOW"))
    return p.withColumn("priority", prio)


def select_due_tables(profile: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Tables updated within the last ``days`` days (or never profiled)."""
    return profile.filter(F.col("last_ts").isNull() | (F.to_date("last_ts") >= F.date_sub(F.lit(as_of), days)))
