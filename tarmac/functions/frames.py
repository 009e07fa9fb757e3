"""Frame-level helpers: deterministic latest row, unions, exact ordered positions,
name normalisation and write-safe types."""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames) -> DataFrame:
    """Union by name, tolerating missing columns (filled with null)."""
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def latest_by(df: DataFrame, keys, order_cols, ascending: bool = False) -> DataFrame:
    """One row per key: the row first in ``order_cols`` (descending by default).

    ``order_cols`` must make the order total for the survivor to be deterministic; rows tied
    on every order column must be identical copies.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    orders = [F.col(c).desc_nulls_last() if not ascending else F.col(c).asc_nulls_last() for c in order_cols]
    w = Window.partitionBy(*keys).orderBy(*orders)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def with_scalar(df: DataFrame, source: DataFrame, expr, name: str) -> DataFrame:
    """Attach one aggregate of ``source`` to every row of ``df`` as column ``name``.

    The aggregate is a single row (partial aggregates on every task, one small merge), so
    broadcasting it is bounded; it is planned inside the same job instead of being fetched
    to the driver first, which would run ``source`` an extra time."""
    return df.crossJoin(F.broadcast(source.agg(expr.alias(name))))


def join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi join on ``keys`` where null matches null (a null group is still a group), keeping
    one copy of each key column as in ``join(..., on=keys)``.  Still a hash / sort-merge
    equi join: Spark plans ``<=>`` on the keys like ``=``."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_rk_{i}"]) for i, k in enumerate(keys)]
    return left.join(r, cond, how).drop(*[f"_rk_{i}" for i in range(len(keys))])


def ordered_position(df: DataFrame, part_cols, order_cols, num_partitions: int | None = None,
                     with_size: bool = False) -> DataFrame:
    """Add ``_pos``: the exact 0-based position of each row inside its ``part_cols`` group
    under the total order ``order_cols``.

    Distributed zip-with-index: range-partition on (group, order), sort inside partitions,
    take the in-partition index from ``monotonically_increasing_id`` (consecutive within a
    partition), and add the count of the same group's rows in earlier partitions.  No group
    is ever gathered into one task, so a group holding a third of the rows (or a value tied
    across most rows) is still spread over many tasks.  The per-partition count table has at
    most (partitions + groups) rows.  Needs the cluster checkpoint folder.

    With ``with_size`` the group's row count is added as ``_n``, summed from the same
    per-partition counts (no extra pass over the rows).
    """
    part_cols = list(part_cols)
    order_cols = list(order_cols)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = part_cols + order_cols
    r = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    # The range bounds come from sampling whose seed depends on the RDD id, so two
    # evaluations of the same plan may partition differently.  Materialise once; the
    # per-partition counts and the join below then read the same rows.
    r = cut_lineage(r)
    stats = r.groupBy("_pid", *part_cols).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*part_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    extra = []
    if with_size:
        stats = stats.withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*part_cols)))
        extra = ["_n"]
    joined = join_on_keys(r, stats.select("_pid", *part_cols, "_first", "_before", *extra), ["_pid", *part_cols])
    return joined.withColumn("_pos", F.col("_before") + F.col("_local") - F.col("_first")).drop(
        "_pid", "_local", "_first", "_before")


_NAME_SEP = re.compile(r"[ \-.]")


def normalise_name(name: str) -> str:
    """Trim; spaces, '-' and '.' become '_'."""
    return _NAME_SEP.sub("_", name.strip())


def normalise_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalise_name(c) for c in df.columns])


def normalise_table_name(name: str) -> str:
    """Table names lose a 'tbl_' prefix and a trailing 's'."""
    n = normalise_name(name).lower()
    if n.startswith("tbl_"):
        n = n[4:]
    if n.endswith("s"):
        n = n[:-1]
    return n


def pascal_case(df: DataFrame) -> DataFrame:
    """snake_case columns to PascalCase."""
    def conv(c: str) -> str:
        return "".join(p[:1].upper() + p[1:] for p in c.split("_") if p)
    return df.toDF(*[conv(c) for c in df.columns])


def snake_case(df: DataFrame) -> DataFrame:
    """Column names to lower snake case as given (CamelCase split at capitals)."""
    def conv(c: str) -> str:
        c = normalise_name(c)
        c = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", c)
        return c.lower()
    return df.toDF(*[conv(c) for c in df.columns])


def safe_types(df: DataFrame, decimals_to_double: bool = True) -> DataFrame:
    """Cast types that Parquet writers or downstream readers choke on: void and interval
    columns become text, decimals become double (optional)."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, (T.NullType, T.DayTimeIntervalType, T.YearMonthIntervalType, T.CalendarIntervalType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        elif decimals_to_double and isinstance(t, T.DecimalType):
            cols.append(F.col(f.name).cast("double").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def clean_strings(df: DataFrame, null_texts=("nan", "None")) -> DataFrame:
    """Text columns: the placeholder texts 'nan' / 'None' become null."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(F.col(f.name).isin(*null_texts), None).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and reorder ``df`` to ``schema``; missing columns become typed nulls.
    Casts use try semantics so unparsable text becomes null instead of failing the job."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            src = df.schema[f.name].dataType
            if src == f.dataType:
                cols.append(F.col(f.name))
            else:
                cols.append((F.col(f.name)).try_cast(f.dataType.simpleString()).alias(f.name)
                            if isinstance(src, T.StringType) else F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in a new folder under the cluster's checkpoint folder
    and return a frame reading it.

    One pass computes the rows (an eager RDD checkpoint computes its input twice), the
    files are columnar and compressed, and they live on shared storage, so a lost executor
    costs no recomputation of the upstream plan.  Used where later steps must read the very
    same rows more than once.
    """
    from tarmac.session import shared_dir
    path = f"{shared_dir(df.sparkSession)}/tarmac_stage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
