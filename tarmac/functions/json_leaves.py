"""Flattening JSON documents into (path, value) leaves.

Spark has no built-in that walks a JSON document of unknown depth, so this is a vectorised
pandas UDF: Arrow batches of documents in, one array of (path, value) structs per document
out.  It is a per-document helper only; grouping, de-duplication and the explode stay in
Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF_TYPE = "array<struct<path:string,value:string>>"


def _not_json(constant):
    raise ValueError(f"{constant} isn't JSON")


def _text(value):
    """Lone surrogates, which no UTF-8 text can hold, become question marks."""
    return str(value).encode("utf-8", "replace").decode("utf-8")


def _leaves(doc):
    if doc is None:
        return []
    try:
        # Keep numbers exactly as written in the document.
        root = json.loads(doc, parse_float=str, parse_int=str, parse_constant=_not_json)
    except (ValueError, TypeError, RecursionError):
        return []
    out = []
    stack = [("", root)]
    while stack:
        path, node = stack.pop()
        path = _text(path)
        if isinstance(node, dict):
            for k, v in reversed(list(node.items())):
                stack.append((f"{path}.{k}" if path else str(k), v))
        elif isinstance(node, list):
            for i in range(len(node) - 1, -1, -1):
                stack.append((f"{path}.{i}" if path else str(i), node[i]))
        elif node is None:
            out.append({"path": path, "value": None})
        elif isinstance(node, bool):
            out.append({"path": path, "value": "true" if node else "false"})
        else:
            out.append({"path": path, "value": _text(node)})
    return out


def _leaves_batch(docs: pd.Series) -> pd.Series:
    return docs.map(_leaves)


_UDF = None


def _udf():
    global _UDF
    if _UDF is None:  # created lazily: defining a pandas UDF needs an active session
        _UDF = F.pandas_udf(_leaves_batch, LEAF_TYPE)
    return _UDF


def leaves_of(doc) -> Column:
    """Array of (path, value) for every scalar leaf of a JSON text column; invalid JSON and
    empty containers give no leaves.  Paths join object keys and 0-based list indices by '.'."""
    return _udf()(F.col(doc) if isinstance(doc, str) else doc)
