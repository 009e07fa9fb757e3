"""Toxicity scores: a linear classifier over character n-grams.

Each n-gram's feature is its naive Bayes log-count ratio between toxic and other texts; a
logistic regression weighs these features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: n-grams are hashed to this many bits.
BITS = 20
SIZES = (4, 5, 6)


def ngrams(text: bytes, seen: np.ndarray) -> np.ndarray:
    """The distinct hashed n-grams of ``text``; ``seen`` is scratch space of false values."""
    b = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    for n in SIZES:
        h = np.full(max(0, len(b) - n + 1), n, np.uint32)
        for k in range(n):
            h = (h ^ b[k:k + len(h)]) * np.uint32(0x01000193)
        seen[(h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    out = np.flatnonzero(seen)
    seen[out] = False
    return out.astype(np.int32)


def fit(toxic: np.ndarray, grams: list[np.ndarray], steps: int = 60, rate: float = 0.3, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A weight for each n-gram, and the intercept.  Both classes weigh the same."""
    sizes, flat = np.array([len(g) for g in grams]), np.concatenate(grams)
    each = np.repeat(toxic, sizes)
    p = np.bincount(flat[each == 1], minlength=1 << BITS)
    q = np.bincount(flat[each == 0], minlength=1 << BITS)
    ratio = np.log((p + 1) / (toxic.sum() + 2)) - np.log((q + 1) / ((toxic == 0).sum() + 2))
    ratio[(p + q < 5) | (np.abs(ratio) < 1)] = 0  # rare, or about as common in either class
    used = ratio[flat] != 0
    of_row, flat = np.repeat(np.arange(len(grams)), sizes)[used], flat[used]
    x = ratio[flat]
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (toxic == 0).sum()))
    w, bias = np.zeros(1 << BITS), 0.0
    square, bias_square = np.full(1 << BITS, 1e-8), 1e-8
    for _ in range(steps):  # gradient descent with a rate for each weight
        z = np.bincount(of_row, x * w[flat], minlength=len(grams)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic)
        slope = np.bincount(flat, x * error[of_row], minlength=1 << BITS) + penalty * w / len(grams)
        square, bias_square = square + slope ** 2, bias_square + error.sum() ** 2
        w, bias = w - rate * slope / np.sqrt(square) * (slope != 0) * 0.1, bias - rate * error.sum() / np.sqrt(bias_square)
    return (w * ratio).astype(np.float32), float(bias)


def toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", sample: int = 4_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each row.

    ``labelled`` has ``id_col`` and ``label_col`` (0 or 1) of rows to learn from; up to
    ``sample`` rows of either class are used, the same ones each time.  Null and empty texts get
    the score of a text without n-grams; without labels of both classes all scores are 0.5."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    order = F.xxhash64("doc_id"), "doc_id"
    # each part of a class is cut before the exchange, so that no task sorts a whole class
    parts = Window.partitionBy("toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(-(-sample // 500)))).orderBy(*order)
    chosen = (labelled.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
              .filter("doc_id is not null and toxic in (0, 1)").distinct()
              .withColumn("n", F.row_number().over(parts)).filter(F.col("n") <= 1_000)
              .withColumn("n", F.row_number().over(Window.partitionBy("toxic").orderBy(*order))).filter(F.col("n") <= sample).drop("n"))

    def extract(batches):
        seen = np.zeros(1 << BITS, bool)
        for b in batches:
            grams = pa.array([ngrams(t, seen) for t in b.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column(0), grams], ["toxic", "grams"])

    def train(batches):
        toxic, grams = [], []
        for b in batches:
            toxic += b.column(0).to_pylist()
            grams += [np.asarray(g.values) for g in b.column(1)]
        if 0 < sum(toxic) < len(toxic):
            weights, bias = fit(np.array(toxic), grams)
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    # the sample is bounded, so one task can hold it and every task can have it
    examples = rows.join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(extract, "toxic int, grams array<int>")
    model = examples.repartition(1).mapInArrow(train, "weights binary, bias double").first()
    weights = np.frombuffer(bytes(model["weights"]), np.float32) if model else np.zeros(1 << BITS, np.float32)
    bias = model["bias"] if model else 0.0

    def score(batches):
        seen = np.zeros(1 << BITS, bool)
        for b in batches:
            z = np.array([weights[ngrams(t, seen)].sum(dtype=float) + bias for t in b.column(1).to_pylist()], float)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["doc_id", "score"])
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
