"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The letters, digits and marks between the white space that separates words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def matching_ids(docs: DataFrame, ids: DataFrame, how: str, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in the single column of ``ids`` (``how`` left_semi), or not
    in it (left_anti).  A null id matches a null id; other columns may have any names."""
    key = ids.toDF("_matching_id").distinct()
    return docs.join(key, docs[id_col].eqNullSafe(key["_matching_id"]), how)


def span_text(spans):
    """An array of (kind, start, end) as the text ``kind:start:end,...``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
