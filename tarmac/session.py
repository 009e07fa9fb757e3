"""Session settings the jobs are designed for.

All timestamps are interpreted in UTC.  AQE is relied upon to turn small join sides into
broadcasts at runtime (a size check made on real statistics, with the sort-merge join as the
fallback) and to split skewed join partitions; the jobs never force a broadcast of a side
whose size grows with the data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName("tarmac")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints, stream state and staged tables.

    Read from ``spark.checkpoint.dir`` or the SparkContext checkpoint folder.  Only when
    neither is set, a folder under the session's warehouse directory (the place the
    deployment already configured for managed tables) is taken and registered as the
    checkpoint folder, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    # the configured folder itself: Spark's own checkpoint folder below it is new in each session
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tarmac_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")
