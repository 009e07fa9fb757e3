"""Keys of tables and the links between them, checked on the data before merges and joins rely on them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols) -> DataFrame:
    """``cols`` of ``df`` with exact copies of a whole row counted once.  Rows are told apart by two
    hashes of all columns, so only those and ``cols`` are exchanged."""
    return df.select(*cols, F.xxhash64(*df.columns).alias("_row"), F.hash(*df.columns).alias("_row2")).distinct()


def audit_link(child: DataFrame, parent: DataFrame, columns: dict[str, str], unlinked_values: dict | None = None) -> DataFrame:
    """One row on the link from ``columns``' keys in ``child`` to its values in ``parent``: ``row_count``,
    ``unlinked_rows`` (a null, or one of ``unlinked_values``), ``orphan_rows`` (no such referenced value),
    ``unused_keys`` (referenced values without rows) and ``max_rows_per_key``.

    Rows are counted per value before the join, so a value that most rows share is one row there."""
    values = [f"k{i}" for i in range(len(columns))]
    rows = distinct_rows(child, [F.col(c).alias(v) for c, v in zip(columns, values)]).groupBy(*values).agg(F.count(F.lit(1)).alias("n"))
    linked = F.lit(True)
    for c, v in zip(columns, values):
        linked = linked & F.col(v).isNotNull()
        if c in (unlinked_values or {}):
            linked = linked & (F.col(v) != unlinked_values[c])
    rows = rows.withColumn("linked", F.coalesce(linked, F.lit(False))).alias("c")
    keys = parent.select(*[F.col(p).alias(v) for p, v in zip(columns.values(), values)]).dropna().distinct().withColumn("known", F.lit(True)).alias("p")
    match = F.col("linked")
    for v in values:
        match = match & (F.col(f"c.{v}") == F.col(f"p.{v}"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    return rows.join(keys, match, "full_outer").agg(
        total(F.lit(True)).alias("row_count"), total(~F.col("linked")).alias("unlinked_rows"),
        total(F.col("linked") & F.col("known").isNull()).alias("orphan_rows"),
        F.count_if(F.col("n").isNull()).alias("unused_keys"),
        F.coalesce(F.max(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("max_rows_per_key"))


def find_key(df: DataFrame, most_columns: int = 2) -> list[str]:
    """The fewest columns, up to ``most_columns``, without nulls whose values tell all different rows
    apart; none if there are none.  Whole numbers, texts and dates can be keys.

    One pass estimates the distinct values of each column.  Combinations that can't reach the number
    of rows are left out; the others are counted exactly, in the order of the table's columns."""
    plain = [c for c, t in df.dtypes if t in ("int", "bigint", "string", "date")]
    counts = distinct_rows(df, plain).agg(F.count(F.lit(1)), *[F.approx_count_distinct(c, 0.02) for c in plain],
                                          *[F.count_if(F.col(c).isNull()) for c in plain]).first()
    rows, values, nulls = counts[0], dict(zip(plain, counts[1:])), dict(zip(plain, counts[1 + len(plain):]))
    full = [c for c in plain if not nulls[c]]
    for size in range(1, most_columns + 1):
        for some in combinations(full, size):
            most = 1.0
            for c in some:
                most *= 1.1 * values[c]  # five standard errors
            if rows and most >= rows and df.select(*some).distinct().count() == rows:
                return list(some)
    return []
