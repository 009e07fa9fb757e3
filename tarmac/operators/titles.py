"""Matching titles of two catalogues that are spelt differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalise_title(title: Column) -> Column:
    """Title case with single blanks; null for a title without text."""
    return F.nullif(F.initcap(F.regexp_replace(F.trim(title), r"\s+", " ")), F.lit(""))


def similar_titles(left: DataFrame, right: DataFrame, least: float = 0.5) -> DataFrame:
    """The most similar ``right_title`` of each ``title`` of ``left``, with their ``similarity``.

    Both frames have a column ``title``.  The similarity is the share of three-letter pieces that two
    titles have in common; numbers must be the same, so phases of a training stay apart.  Titles that
    are similar enough share one of their rarest pieces, and only such pairs are compared."""
    text = F.concat(F.lit(" "), F.lower("title"), F.lit(" "))
    piece = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))))
    titles = lambda df, side: df.filter(F.length("title") > 0).select("title").distinct().withColumn("side", F.lit(side))
    pieces = titles(left, "left").unionByName(titles(right, "right")).select("side", "title", piece.alias("piece"))
    ranked = pieces.join(pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n")), "piece").groupBy("side", "title").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("n", "piece"))), lambda x: x["piece"]).alias("pieces"))
    rarest = F.slice("pieces", F.lit(1), F.size("pieces") - F.ceil(F.size("pieces") * least).cast("int") + 1)
    entries = ranked.withColumn("numbers", F.regexp_extract_all("title", F.lit("[0-9]+"), F.lit(0))).withColumn("piece", F.explode(rarest))
    other = entries.filter("side = 'right'").select("piece", "numbers", F.col("title").alias("right_title"), F.col("pieces").alias("_pieces"))
    pairs = entries.filter("side = 'left'").join(other, ["piece", "numbers"]).withColumn(
        "similarity", F.size(F.array_intersect("pieces", "_pieces")) / F.size(F.array_union("pieces", "_pieces")))
    best = pairs.filter(F.col("similarity") >= least).groupBy("title").agg(F.min(F.struct((-F.col("similarity")).alias("far"), F.col("right_title"))).alias("_b"))
    return best.select("title", F.col("_b.right_title").alias("right_title"), (-F.col("_b.far")).alias("similarity"))
