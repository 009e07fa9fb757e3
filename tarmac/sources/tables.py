"""Source table access.

Every table lives as ``<folder>/<name>.parquet``.  Reads go through ``spark.read.parquet`` so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "app_users", "bookings", "booking_details", "payments", "tickets", "flight_legs",
    "programme_items", "crew_leaves", "airline_pax", "web_report_rows", "ad_insights",
    "festival_calendar", "work_orders", "leave_types",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table."""
    return spark.read.parquet(table_path(folder, name))


def read_tolerant(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Parquet read that skips corrupt or vanished files and does not merge schemas.

    Returns ``None`` when the path does not exist at all, so callers can treat a missing
    table as a first load.
    """
    reader = (spark.read.option("mergeSchema", "false")
              .option("ignoreCorruptFiles", "true")
              .option("ignoreMissingFiles", "true"))
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except Exception as exc:  # AnalysisException: path does not exist
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def jdbc_snapshot(spark: SparkSession, url: str, table: str, properties: dict,
                  partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Full read of one database table, split on a numeric column when bounds are given.

    The split replaces paging through the table from the driver: each executor task reads
    one key range directly.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties)
