"""Similar texts: documents whose sets of word shingles have a Jaccard similarity of at least a limit.

A set's shingles are put in a fixed order, rare ones first.  Two similar sets share a shingle of
their prefixes, the first fifth or so.  Sets with the same prefix and size form a group, and groups
that meet in a shingle are compared by size and by the shingle's place before any member is.

A family of near copies meets in every common shingle, so its pairs aren't formed.  Its groups are
first compared with one centre per shingle, which links most of them.  After that, only groups of
different components are paired, and of a component each size and place just once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage
from tarmac.llm.near_duplicates import components

#: Counters for shingle frequencies, and counters in one row.  They only set the order of shingles:
#: frequent ones go last.  More counters tell more of them apart; results don't change.
COUNTERS, SLICE = 1 << 20, 1024
#: Texts are looked up by a broadcast of up to so many keys, beyond that by a shuffle.
BROADCAST_KEYS = 1_000_000


def shingles(text: bytes, words: int = 5) -> np.ndarray:
    """Distinct 64-bit hashes of the word sequences of a text, sorted; a shorter text is one sequence."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    line, ends = b" ".join(found), list(accumulate(len(w) + 1 for w in found))
    h = xxhash.xxh64_intdigest
    return np.unique(np.array([h(line)] if len(found) <= words else
                              [h(line[a:b - 1]) for a, b in zip([0, *ends], ends[words - 1:])], np.uint64))


def set_key(found: np.ndarray) -> int:
    """64-bit hash of a set, signed."""
    return xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63)


def counter(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(COUNTERS)).astype(np.int64)


def survey(rows: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``key`` (hash of the set, null if empty) of each row.
    Rows with a ``slot`` hold a slice of a task's shingle counts instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known, names = np.zeros(COUNTERS, np.int32), {}, ["doc_id", "text_key", "n_shingles", "key", "slot", "counts"]
        ids = None
        for b in batches:
            ids, fresh = b.column(0).type, [np.empty(0, np.int64)]
            for k, t in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                if k not in known:
                    found = shingles(t, words)
                    known[k] = len(found), set_key(found) if len(found) else None
                    fresh.append(counter(found))
            counts += np.bincount(np.concatenate(fresh), minlength=COUNTERS).astype(np.int32)
            size, key = zip(*(known[k] for k in b.column(1).to_pylist())) if b.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(size, pa.int64()), pa.array(key, pa.int64()),
                                              pa.nulls(b.num_rows, pa.int32()), pa.nulls(b.num_rows, pa.binary())], names)
        if known:
            n = COUNTERS // SLICE
            yield pa.RecordBatch.from_arrays([pa.nulls(n, ids), *[pa.nulls(n, pa.int64())] * 3, pa.array(range(n), pa.int32()),
                                              pa.array([c.tobytes() for c in counts.reshape(n, SLICE)], pa.binary())], names)

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_key bigint, n_shingles bigint, "
                                "key bigint, slot int, counts binary")


def frequencies(surveyed: DataFrame) -> np.ndarray:
    """Shingle counts of all tasks, summed slice by slice, on a logarithmic scale of one byte each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for slot, counts in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                total[slot] = total.get(slot, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        if total:
            levels = [np.round(6 * np.log2(c + 1)).astype(np.uint8).tobytes() for c in total.values()]
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(levels, pa.binary())], ["slot", "levels"])

    slices = surveyed.filter("slot is not null").select("slot", "counts").repartition("slot")
    out = np.zeros((COUNTERS // SLICE, SLICE), np.uint8)
    for slot, levels in slices.mapInArrow(run, "slot int, levels binary").collect():  # a row per slice, 1 MB in all
        out[slot] = np.frombuffer(levels, np.uint8)
    return out.ravel()


def prefixes(rows: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """``key``, ``text_key``, ``size``, ``grp`` (hash of prefix and size) and ``prefix`` of each set, at
    least once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for b in batches:
            out = []
            for k, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if k in seen:
                    continue
                seen.add(k)
                found = shingles(t, words)
                key, n = set_key(found), len(found)
                if n:
                    first = found[np.lexsort((found, levels[counter(found)]))][:n + 1 - -(-percent * n // 100)].view(np.int64)
                    out.append({"key": key, "text_key": k, "size": n, "prefix": first.tolist(),
                                "grp": xxhash.xxh64_intdigest(first.tobytes(), n) - (1 << 63)})
            yield pa.RecordBatch.from_pylist(out, kind)

    kind = pa.schema([("key", pa.int64()), ("text_key", pa.int64()), ("size", pa.int64()), ("grp", pa.int64()), ("prefix", pa.list_(pa.int64()))])
    return rows.select("text_key", "text").mapInArrow(run, "key bigint, text_key bigint, size bigint, grp bigint, prefix array<bigint>")


def may_be_similar(a: str, b: str, percent: int):
    """Whether the sizes, and what follows the common shingle's places, allow the similarity.  True for
    every similar pair at the first shingle that both have."""
    size, place = (lambda x: F.col(f"{x}.size")), (lambda x: F.col(f"{x}.place"))
    most = 1 + F.least(size(a) - place(a), size(b) - place(b))
    return ((100 * F.least(size(a), size(b)) >= percent * F.greatest(size(a), size(b)))
            & ((100 + percent) * most >= percent * (size(a) + size(b))))


def chosen(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` whose ``name`` is in ``keys``."""
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, name, "left_semi")


def verified(pairs: DataFrame, found: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``: set keys) that are similar, by their whole sets.

    First their prefixes are compared: of the shingles that two sets share, all up to the end of the
    prefix that ends first are in both prefixes, and what follows is bounded by the rest of its set."""
    pairs = cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a != b").distinct())
    ends = lambda df: cut_lineage(df.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    sets = cut_lineage(chosen(found, ends(pairs), "key").dropDuplicates(["key"]))
    side = lambda df, name: df.select(*[F.col(c).alias(f"{name}_{c}") for c in df.columns])
    both = lambda df, on: on.join(side(df, "a"), F.col("a") == F.col("a_key")).join(side(df, "b"), F.col("b") == F.col("b_key"))
    rest = lambda x: F.col(f"{x}_size") - F.size(f"{x}_prefix")
    most = F.size(F.array_intersect("a_prefix", "b_prefix")) + F.greatest(rest("a"), rest("b"))
    likely = cut_lineage(both(sets, pairs).filter((100 + percent) * most >= percent * (F.col("a_size") + F.col("b_size"))).select("a", "b"))

    texts = cut_lineage(chosen(sets.select("key", "text_key"), ends(likely), "key"))
    texts = chosen(rows, texts.select("text_key"), "text_key").groupBy("text_key").agg(F.first("text").alias("text")).join(texts, "text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            same = []
            for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                x, y = shingles(x, words), shingles(y, words)
                same.append((100 + percent) * len(np.intersect1d(x, y, assume_unique=True)) >= percent * (len(x) + len(y)))
            yield b.select([0, 1]).filter(pa.array(same, pa.bool_()))
    return both(cut_lineage(texts.select("key", "text")), likely).select("a", "b", "a_text", "b_text").mapInArrow(run, "a bigint, b bigint")


def similar_sets(rows: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of all sets that are similar to another one, by set key."""
    found = cut_lineage(prefixes(rows, levels, words, percent))
    members = cut_lineage(found.select("grp", "key").distinct())
    postings = found.select("grp", "size", F.posexplode("prefix").alias("at", "shingle")).select("shingle", "grp", "size", (F.col("at") + 1).alias("place"))
    met = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("shingle")
    postings = cut_lineage(postings.join(met, "shingle").distinct())

    # a group and the one that has the shingle first, of its own class of sizes and the one below
    near = F.floor(F.log(F.col("size").cast("double")) / float(np.log(100 / percent)))
    classed = postings.withColumn("near", near)
    centres = classed.groupBy("shingle", "near").agg(F.min(F.struct("place", "grp", "size")).alias("c"))
    centres = centres.select("shingle", F.explode(F.array("near", F.col("near") + 1)).alias("near"), "c.*")
    linked = (classed.alias("g").join(centres.alias("c"), ["shingle", "near"]).filter(may_be_similar("g", "c", percent))
              .select(F.col("g.grp").alias("a"), F.col("c.grp").alias("b")).distinct())
    least = members.groupBy("grp").agg(F.min("key").alias("least"))
    of = lambda name: least.select(F.col("grp").alias(name), F.col("least").alias(f"{name}_key"))
    pairs = linked.join(of("a"), "a").join(of("b"), "b").select(F.col("a_key").alias("a"), F.col("b_key").alias("b"))
    same_group = members.join(least, "grp").select(F.col("key").alias("a"), F.col("least").alias("b"))
    first = components(verified(pairs.unionByName(same_group), found, rows, words, percent))

    # what is left: groups of different components
    comp = cut_lineage(members.join(first, members["key"] == first["node"], "left")
                       .select("grp", "key", F.coalesce("root", "key").alias("comp")))
    held = cut_lineage(postings.join(comp.select("grp", "comp").distinct(), "grp"))
    kinds = cut_lineage(held.select("shingle", "comp", "size", "place").distinct())
    hits = kinds.alias("a").join(kinds.alias("b"), "shingle").filter((F.col("a.comp") < F.col("b.comp")) & may_be_similar("a", "b", percent))
    hits = hits.select("shingle", *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "ab" for c in ("comp", "size", "place")])
    for s in "ab":
        mine = held.select("shingle", *[F.col(c).alias(f"{s}_{c}") for c in ("comp", "size", "place", "grp")])
        hits = hits.join(mine, ["shingle", f"{s}_comp", f"{s}_size", f"{s}_place"])
    hits = hits.select("a_grp", "a_comp", "b_grp", "b_comp").distinct()
    for s in "ab":
        hits = hits.join(comp.select(F.col("grp").alias(f"{s}_grp"), F.col("comp").alias(f"{s}_comp"), F.col("key").alias(s)), [f"{s}_grp", f"{s}_comp"])
    within = comp.alias("x").join(comp.alias("y"), "grp").filter("x.comp < y.comp").select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
    second = verified(hits.select("a", "b").unionByName(within), found, rows, words, percent)
    return components(first.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(second))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` of each row.

    Two rows link if their sets of ``words``-word shingles have ``percent`` % or more in common.
    ``component_id`` is the smallest id reachable over links, the row's own included.  Case of A to Z
    doesn't count.  Null texts and texts without words have no shingles and link with nothing; rows
    that repeat an id stay.  Shingles and sets are compared by 64-bit hashes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    surveyed = cut_lineage(survey(rows, words))
    sets = surveyed.filter("slot is null").select("doc_id", "n_shingles", "key")
    groups = similar_sets(rows, frequencies(surveyed), words, percent)

    first = sets.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    linked = cut_lineage(groups.join(first, groups["node"] == first["key"]).select("key", "root", "first_id"))
    least = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = first.join(linked.join(least, "root").select("key", "least_id"), "key", "left").select(
        "key", F.coalesce("least_id", "first_id").alias("component_id"))
    return sets.join(named, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
