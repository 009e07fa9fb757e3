"""Tables in parts, with writes that are atomic and can be repeated.

A part (a year, a sector, a bucket of keys) has one or more folders of Parquet files.  A write puts
its rows in new folders and then publishes a ledger, which lists the folders of the whole table
and the batches written so far.  Readers follow the latest ledger: they never see half a write, and
parts that a write doesn't touch keep their files.  Replaced folders stay for those who still read
them; storage rules can expire what no recent ledger lists.  One writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import shared_dir
from tarmac.sources.sinks import file_system, publish, read_current

#: A row per folder, and one without folder per write, which has the table's columns as JSON.
LEDGER = "part string, folder string, batch string, columns string"


def table_home(spark: SparkSession, name: str, source: str) -> str:
    """Shared folder of the table ``name`` that a job keeps for the tables in ``source``."""
    return f"{shared_dir(spark)}/tarmac_tables/{name}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def new_home(spark: SparkSession, name: str) -> str:
    """A shared folder for a table ``name`` that starts empty."""
    return f"{shared_dir(spark)}/tarmac_tables/{name}/{uuid.uuid4().hex}"


def folder_name(value: Column) -> Column:
    """A folder name for any text: its bytes, so blanks, case and marks stay apart."""
    return F.coalesce(F.concat(F.lit("s"), F.hex(value.cast("string").cast("binary"))), F.lit("null"))


def part_of(folder: str) -> str | None:
    name = folder.rsplit("=", 1)[1]
    return None if name == "null" else bytes.fromhex(name[1:]).decode()


def ledger(spark: SparkSession, path: str) -> list[Row]:
    """The current ledger of a table; empty before the first write."""
    current = read_current(spark, f"{path}/ledger", LEDGER)
    return current.collect() if current else []


def read_parts(spark: SparkSession, path: str, parts=None) -> DataFrame | None:
    """The table at ``path``, or its rows in ``parts`` only; None before the first write."""
    rows = ledger(spark, path)
    if not rows:
        return None
    wanted = None if parts is None else {None if p is None else str(p) for p in parts}
    schema = T.StructType.fromJson(json.loads(next(r.columns for r in rows if r.columns)))
    folders = [r.folder for r in rows if r.folder and (wanted is None or r.part in wanted)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(df: DataFrame, path: str, part: Column, keep: str, batch: str | None = None) -> bool:
    """Write ``df`` in parts by the value of ``part`` and publish them.

    ``keep`` says what stays of the table: ``all`` appends, ``others`` replaces the parts that ``df``
    has rows of, ``none`` replaces the table.  A ``batch`` that was written before is left out; the
    result says whether ``df`` was written.  Rows are dealt out by size, so a large part is written
    by several tasks and small parts share one."""
    spark, old = df.sparkSession, ledger(df.sparkSession, path)
    if batch and any(r.batch == batch for r in old):
        return False
    home = f"{path}/data/{uuid.uuid4().hex}"
    df.withColumn("_part", folder_name(part)).hint("rebalance", "_part").write.partitionBy("_part").parquet(home)
    fs, root = file_system(spark, home)
    folders = [f.getPath().toString() for f in fs.listStatus(root) if f.isDirectory() and f.getPath().getName().startswith("_part=")]
    new = [(part_of(f), f, batch, None) for f in folders]
    touched = {p for p, *_ in new}
    stay = [tuple(r[:3]) + (None,) for r in old if not r.folder and r.batch or r.folder and (keep == "all" or keep == "others" and r.part not in touched)]
    rows = [(None, None, batch, df.schema.json()), *new, *stay]
    publish(spark.createDataFrame(rows, LEDGER).coalesce(1), f"{path}/ledger")
    return True
