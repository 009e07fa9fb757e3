"""Source divergence audit: how far the word use of a language's sources lies apart.

Each language keeps its frequent terms.  In blocks of terms, every source has a bitmap of term ids
for each count it gives them; AND and popcount of two sources' bitmaps tell how many terms have one
count here and another there, which is all that the sum of probability differences needs.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage, ordered_position

#: Letters: A to Z and everything beyond ASCII, on UTF-8 bytes.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Terms of a block, a multiple of 64.
BLOCK = 512
#: Terms that a task counts before it passes them on.
HELD_TERMS = 1_000_000
SCALE, SMOOTHING = 1_000_000_000, 5
FOUND = "lang string, source string, part string, item string, value bigint"


def term_counts(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``n`` occurrences and ``docs`` documents per ``lang``, ``source`` and ``term``.  Each source also
    has a row for the empty term, so sources without terms appear."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs_with = defaultdict(Counter), defaultdict(Counter)

        def flush() -> pa.RecordBatch:
            rows = [(*g, t.decode(), n, docs_with[g][t]) for g, c in counts.items() for t, n in c.items()]
            counts.clear()
            docs_with.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                zip(*rows), (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))], ["lang", "source", "term", "n", "docs"])

        size = 0
        for b in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in b.columns)):
                terms, group = TERM.findall(text.lower()), (lang, source)
                counts[group].update(terms)
                counts[group][b""] += 0
                own = set(terms)
                docs_with[group].update(own)
                size += len(own)
            if size > HELD_TERMS:
                size = 0
                yield flush()
        if counts:
            yield flush()

    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(known(lang_col), known(source_col), known(text_col).cast("binary"))
    parts = rows.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: int, total: int, terms: int) -> int:
    return 1 + SCALE * (count + SMOOTHING) // (total + SMOOTHING * terms)


def bitmaps(ids: np.ndarray, counts: np.ndarray, size: int) -> tuple[list[int], np.ndarray]:
    """The counts that a source gives a block's terms, and the bitmap of term ids for each; terms that
    it lacks are the complement of all others."""
    levels, at = np.unique(counts, return_inverse=True)
    bits = np.zeros((len(levels) + 1, BLOCK), bool)
    bits[at + 1, ids] = True
    bits[0, :size] = ~bits[:, :size].any(axis=0)
    return [0, *levels.tolist()], np.packbits(bits, axis=1).view(np.uint64)


def compare_block(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Differences between all sources over a block of terms, both ways, and each source's ``top``
    terms above the language's probability."""
    rows = defaultdict(list)
    for source, *row in zip(*(terms[c].to_pylist() for c in ("source", "id", "n", "term", "total"))):
        rows[source].append(row)
    size, out, maps = max(r[0] for g in rows.values() for r in g) + 1, [], {}
    lang = groups["lang"][0].as_py()
    for source, own, whole, kept in zip(*(groups[c].to_pylist() for c in ("source", "own_total", "lang_total", "terms"))):
        mine = rows.get(source, [])
        ids, counts = (np.array([r[k] for r in mine], np.int64) for k in (0, 1))
        levels, bits = bitmaps(ids, counts, size)
        maps[source] = np.array([probability(c, own, kept) for c in levels], np.int64), bits
        above = [(probability(n, own, kept) - probability(total, whole, kept), term) for _, n, term, total in mine]
        above = sorted(((v, t) for v, t in above if v > 0), key=lambda x: (-x[0], x[1].encode()))
        out += [(lang, source, "term", t, v) for v, t in above[:top]]
    for (a, (p, x)), (b, (q, y)) in combinations(maps.items(), 2):
        joint = np.bitwise_count(x[:, None] & y[None]).sum(axis=2, dtype=np.int64)
        value = int((joint * abs(p[:, None] - q[None])).sum())
        out += [(lang, a, "pair", b, value), (lang, b, "pair", a, value)]
    return pa.table([pa.array(c, pa.int64() if i == 4 else pa.string()) for i, c in enumerate(zip(*out))] if out else
                    [pa.array([], pa.int64() if i == 4 else pa.string()) for i in range(5)], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, then item).

    Part ``pair``: each other source of the language, with the sum of the differences between both
    sources' term probabilities in billionths.  Part ``term``: the ``top_terms`` terms that the source
    uses most above its language.  Terms in fewer than ``min_documents`` documents of a language
    don't count.  Null languages, sources and texts count as empty; a language without terms has
    pairs of value 0."""
    counts = cut_lineage(term_counts(docs, lang_col, source_col, text_col))
    kept = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_documents)
    # in order of frequency, so the terms of a block share few counts
    placed = cut_lineage(ordered_position(kept.select("lang", "term", "total"), ["lang"], ["total", "term"]).select(
        "lang", "term", "total", F.floor(F.col("_pos") / BLOCK).alias("block"), (F.col("_pos") % BLOCK).alias("id")))
    cells = cut_lineage(counts.join(placed, ["lang", "term"]).select("lang", "block", "source", "id", "n", "term", "total"))

    langs = placed.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    own = cells.groupBy("lang", "source").agg(F.sum("n").alias("own_total"))
    groups = cut_lineage(counts.filter("term = ''").select("lang", "source").join(own, ["lang", "source"], "left")
                         .join(langs, "lang", "left").fillna(0, ["own_total", "lang_total", "terms"]))
    by_block = groups.join(placed.select("lang", "block").distinct(), "lang")
    found = cut_lineage(cells.groupBy("lang", "block").cogroup(by_block.groupBy("lang", "block")).applyInArrow(
        lambda a, b: compare_block(a, b, top_terms), FOUND).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))

    other = groups.select("lang", F.col("source").alias("item"))
    no_terms = groups.filter("terms = 0").join(other, "lang").filter("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.unionByName(no_terms).withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))
