"""Publishing results.

``publish`` writes a frame as a new *version* folder under the target
(``<target>/version=<n>``) and readers take the highest version that carries Spark's
``_SUCCESS`` marker.  A reader therefore never sees half a write, a failed attempt is simply
an uncommitted version, and the table being replaced can be read while the new version is
written (which a plain overwrite of the same path refuses).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, target: str) -> list[tuple[int, bool]]:
    """(version number, committed) pairs under ``target``; empty when it does not exist."""
    fs, p = file_system(spark, target)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            try:
                n = int(name[len(VERSION_PREFIX):])
            except ValueError:
                continue
            committed = fs.exists(st.getPath().suffix("/_SUCCESS"))
            out.append((n, committed))
    return sorted(out)


def current_version_path(spark: SparkSession, target: str) -> str | None:
    committed = [n for n, ok in _versions(spark, target) if ok]
    if not committed:
        return None
    return f"{target.rstrip('/')}/{VERSION_PREFIX}{committed[-1]}"


def read_current(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    """The latest committed version of a published table, or None before the first publish."""
    path = current_version_path(spark, target)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def publish(df: DataFrame, target: str, partition_by=None, retries: int = 3, repartition_by=None) -> str:
    """Write ``df`` as the next version of ``target`` and return its path.

    ``repartition_by`` hash-partitions on the given columns first so each output partition
    folder is written by few tasks; AQE coalesces small shuffle partitions.  A failed write is
    retried as a fresh version, up to ``retries`` attempts.
    """
    spark = df.sparkSession
    last_error = None
    for _attempt in range(retries):
        existing = _versions(spark, target)
        nxt = (existing[-1][0] + 1) if existing else 0
        path = f"{target.rstrip('/')}/{VERSION_PREFIX}{nxt}"
        out = df
        if repartition_by:
            out = out.repartition(*([repartition_by] if isinstance(repartition_by, str) else repartition_by))
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        try:
            writer.parquet(path)
            return path
        except Exception as exc:  # a lost executor or storage hiccup: new version, try again
            last_error = exc
            time.sleep(1)
    raise last_error


def publish_all(frames: dict, out: str, partition_by: dict | None = None) -> dict:
    """Publish a named set of frames under ``out/<name>``; returns the version paths."""
    partition_by = partition_by or {}
    return {name: publish(df, f"{out.rstrip('/')}/{name}", partition_by=partition_by.get(name))
            for name, df in frames.items()}
