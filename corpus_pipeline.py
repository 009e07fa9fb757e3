"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists its steps; each takes (spark, docs, folder) and returns what the next one reads.
``run`` applies them to a folder's ``documents``, writing each step's result to shared storage.
A null id is an id like any other; null texts fail the quality rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage
from tarmac.llm import jobs
from tarmac.llm.common import matching_ids
from tarmac.llm.decontamination import benchmark_matches
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.packing import pack
from tarmac.llm.quality_rules import passing_documents
from tarmac.llm.secrets import redact_secrets


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, counted again."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that recur over their host."""
    return with_length(passing_documents(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows go."""
    first = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    kept = matching_ids(docs, first, "left_semi")
    return kept.withColumn("_same_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_same_text"]).drop("_same_text")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's ``benchmark``."""
    found = benchmark_matches(docs, jobs.table(spark, folder, "benchmark"))
    return matching_ids(docs, found.select("doc_id"), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return with_length(redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenised pieces of all documents with their place in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), jobs.END_ID)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's ``documents``."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
