"""Quality rules: text statistics, and lines that recur over a host's documents.

Lines are normalised and hashed, and each line's distinct documents are counted per host.  Lines
above the limit are boilerplate: they are taken off, and a document that little is left of is
rejected.  Built from SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage
from tarmac.llm.common import SPACE, WORD


def words_of(text):
    return F.array_remove(F.split(text, SPACE + "+"), "")


def line_hash(line):
    """Hash of a line's words; case and blanks don't count."""
    return F.xxhash64(words_of(F.lower(line)))


def repeated_places(windows):
    """Places of the values that ``windows`` holds twice or more, in order."""
    def places(ordered):
        again = F.transform(ordered, lambda s, i: F.when(
            (s["h"] == F.get(ordered, i - 1)["h"]) | (s["h"] == F.get(ordered, i + 1)["h"]), s["i"]))
        return F.array_compact(again)
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # one pass through a nested array gives the sorted one a name
    found = F.flatten(F.transform(F.array(placed), places))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(found))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
    ``lines`` (hash and words of each line that has a word; case and blanks don't count)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    window = lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    covered = F.aggregate(F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3)))),
                          F.lit(0), lambda a, b: a + b)
    return (docs
            .withColumn("_words", words_of(text))
            .withColumn("_lines", F.filter(F.split(text, "\n"), lambda s: s.rlike(WORD)))
            .withColumn("_windows", F.slice(F.transform("_words", window), 1, F.greatest(F.size("_words") - 2, F.lit(0))))
            .withColumn("_places", repeated_places(F.col("_windows")))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda a, w: a + F.length(w)),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
                "lines": F.transform(F.transform("_lines", lambda s: words_of(F.lower(s))),
                                     lambda w: F.struct(F.xxhash64(w).alias("line"), F.size(w).alias("words")))})
            .drop("_words", "_lines", "_windows", "_places"))


def frequent_lines(rows: DataFrame, max_documents: int) -> DataFrame:
    """``line`` (hash of host and line) of the lines in over ``max_documents`` documents of a host.

    ``rows`` has ``host``, ``text_id`` and ``lines``.  Equal texts are one document."""
    parts = rows.select("host", "text_id", F.explode("lines.line").alias("line")).select(F.xxhash64("host", "line").alias("line"), "text_id")
    counts = parts.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
    return cut_lineage(counts.filter(F.col("documents") > max_documents).select("line"))


def judged(docs: DataFrame, id_col: str, text_col: str, host_col: str, min_words: int, max_repeat_percent: int,
           max_documents: int, min_left: float) -> DataFrame:
    """The columns of ``quality_rules``, and for each row ``text_key`` (hash of host and text) and
    ``frequent`` (hashes of host and line of the lines to take off, or null)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    rows = text_statistics(rows).withColumns({"row_id": F.monotonically_increasing_id(), "text_id": F.xxhash64("host", "lines.line"),
                                               "text_key": F.xxhash64("host", "text")})
    rows = cut_lineage(rows.drop("text"))

    lines = rows.select("row_id", "host", F.explode("lines").alias("x")).select(
        "row_id", F.xxhash64("host", "x.line").alias("line"), "x.words")
    frequent = frequent_lines(rows, max_documents)
    removed = lines.join(frequent, "line").groupBy("row_id").agg(
        F.sum("words").alias("removed_words"), F.collect_set("line").alias("frequent"))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (rows.drop("lines").join(removed, "row_id", "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("removed_words") >= min_left * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words",
                    "base_failed", "kept", "text_key", "frequent"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  min_words: int = 50, max_repeat_percent: int = 50, max_documents: int = 20,
                  min_left: float = 0.2) -> DataFrame:
    """Statistics and verdict of each row: ``base_failed`` (too few words, or too many of them
    repeated) and ``kept``.

    A line in over ``max_documents`` documents of a host is taken off; ``removed_words`` counts
    its words.  Rows with less than ``min_left`` of their words left are rejected.  Copies
    count as one document, so a text isn't boilerplate for having them; edited copies are documents.  A null text
    has no words and fails; null hosts form one host; each row gets its own verdict even if ids
    repeat."""
    return judged(docs, id_col, text_col, host_col, min_words, max_repeat_percent, max_documents, min_left).drop("text_key", "frequent")


def passing_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", min_words: int = 50,
                      max_repeat_percent: int = 50, max_documents: int = 20, min_left: float = 0.2) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, their texts without the lines it takes off."""
    rows = judged(docs, host_col, text_col, host_col, min_words, max_repeat_percent, max_documents, min_left)
    kept = cut_lineage(rows.filter("kept").select(F.col("text_key").alias("_text_key"), F.col("frequent").alias("_frequent"))
                       .dropDuplicates(["_text_key"]))
    left = F.filter(F.split(text_col, "\n"), lambda s: ~F.array_contains("_frequent", F.xxhash64(host_col, line_hash(s))))
    return (docs.withColumn("_text_key", F.xxhash64(host_col, text_col)).join(kept, "_text_key")
            .withColumn(text_col, F.when(F.col("_frequent").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")))
            .drop("_text_key", "_frequent"))
