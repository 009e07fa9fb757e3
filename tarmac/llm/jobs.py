"""Ready-made jobs of (spark, folder) over the tables ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (decontamination, license_scan, near_duplicates, packing, personal_data, quality_rules,
                        repeated_text, secrets, sharding, shingle_join, source_divergence, toxicity)
from tarmac.llm.common import span_text

#: The packing jobs' tokenizer, below the folder TOKENIZER_DIR, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def span_digest(found: DataFrame, kinds: list[str], by_kind: bool) -> DataFrame:
    """Counts of the pattern kinds, a digest of their spans, and all spans as text."""
    place = lambda s: F.coalesce(F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"]), F.lit(0))
    last = lambda s: F.when(place(s) == 0, F.lit(len(kinds) + 1)).otherwise(place(s))
    order = (lambda s: (last(s).alias("a"), s["start"].alias("b"))) if by_kind else (lambda s: (s["start"].alias("a"), last(s).alias("b")))
    ordered = F.transform(F.array_sort(F.transform("spans", lambda s: F.struct(*order(s), s["end"].alias("end"), s.alias("s")))), lambda x: x["s"])
    base = F.filter("ordered", lambda s: s["kind"].isin(kinds))
    count = lambda k: (F.size("spans") - F.size(F.filter("spans", lambda s: s["kind"] != k))).cast("long").alias(f"n_{k}")
    counts = [count(k) for k in kinds]
    return found.withColumn("ordered", ordered).select(
        "doc_id", *counts, F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"), span_text(F.col("ordered")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it is."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from two thirds of the labels; the rest is held out."""
    held = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 3 == 1
    scores = toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").filter(~held("doc_id")))
    return scores.select("doc_id", held("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document."""
    groups = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, digest and spans."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    return span_digest(found, ["email", "ip", "card", "phone"], by_kind=True)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts, digest and spans."""
    return span_digest(secrets.secrets(table(spark, folder, "documents")), ["assign", "access", "hex"], by_kind=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    found = repeated_text.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents."""
    return license_scan.license_notices(table(spark, folder, "documents"))


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                    F.crc32(text).alias("text_crc32"))
    return sharding.mixed_shards(rows, 8).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                                 F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    return quality_rules.quality_rules(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of up to 4,096 tokens."""
    packed = packing.pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return shingle_join.similar_documents(table(spark, folder, "documents"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))
