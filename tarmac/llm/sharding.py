"""Shards that each hold the same mixture of sources.

Rows are shuffled within their source and ranked; ordered by rank over source size, the sources
interleave in proportion, and any cut through that order has the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage, ordered_position


def mixed_shards(rows: DataFrame, shards: int, source_col: str = "source", id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Shard sizes differ by one row at most.  Null sources form one source; rows that repeat an id
    are placed each.  Both orders come from range partitions, so no source is gathered in one
    task.  Pass the ids and what belongs to them rather than whole texts: rows are sorted twice.
    Columns named shard or slot are replaced."""
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    kept = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")])
    keyed = cut_lineage(rows.select(F.col(source_col).alias("source"), order.alias("shuffle"), kept.alias("row")))
    ranked = ordered_position(keyed, ["source"], ["shuffle"], with_size=True)
    mixed = ranked.select(((F.col("_pos") + 0.5) / F.col("_n")).alias("rank"), "shuffle", "row")
    placed = ordered_position(mixed, [], ["rank", "shuffle"], with_size=True)
    first = F.expr(f"(shard * _n + {shards - 1}) div {shards}")
    return placed.withColumn("shard", F.expr(f"_pos * {shards} div _n")).select("row.*", F.col("shard").cast("int").alias("shard"),
                                                    (F.col("_pos") - first).alias("slot"))
