"""SimHash near-duplicates: every pair of fingerprints within a Hamming radius, by ball hashing.

A fingerprint's ball holds all values within half the radius.  Two fingerprints are within the
radius exactly if their balls meet, so equal ball members show every link and no others.  The
ball of a 64-bit value at half radius 2 has 2,081 members.  They are dealt out by their leading
bits: a fingerprint goes once to each of the 79 leading-bit values its ball reaches, and the
task there forms the members that start so.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage

#: Ball members formed at once in a task; larger sets are first split by their next bit.
BALL_ROWS = 4_000_000
#: A task's share is two to this power leading-bit values.
BUCKETS_BITS = 4
#: Fingerprints that a task's share holds on average, at most.
SHARE_ROWS = 2_000_000


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """64-bit fingerprint: a bit is 1 if over half of the shingles' XXH64 values have it.
    A text without words gets zero."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, 42)]
    else:
        h = xxhash.xxh64_intdigest
        hashes = [h(line[a:b - 1], 42) for a, b in zip([0, *ends], ends[shingle_words - 1:])]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each row; a null text
    counts as empty."""
    def run(batches):
        for b in batches:
            values = np.array([simhash(t, shingle_words) for t in b.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


@cache
def flips(bits: int, most: int) -> np.ndarray:
    """All masks that change up to ``most`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)],
                    dtype=np.uint64)


def meetings(fps: np.ndarray, base: np.ndarray, left: np.ndarray, bits: int, found: list[np.ndarray]) -> None:
    """Append to ``found`` the pairs of ``fps`` with a common ball member, neighbours only: those
    who meet in one member form a chain.  The members are ``base`` with up to ``left`` of the
    lowest ``bits`` bits changed."""
    if len(fps) < 2:
        return
    sizes = {int(k): len(flips(bits, int(k))) for k in np.unique(left)}
    if bits and sum(n * int((left == k).sum()) for k, n in sizes.items()) > BALL_ROWS:
        top = np.uint64(1 << (bits - 1))
        for value in (np.uint64(0), top):
            rest = left - ((base & top) != value)
            own = rest >= 0
            meetings(fps[own], (base[own] & ~top) | value, rest[own], bits - 1, found)
        return
    members = np.concatenate([(base[left == k][:, None] ^ flips(bits, k)).ravel() for k in sizes])
    owners = np.concatenate([np.repeat(fps[left == k], n) for k, n in sizes.items()])
    order = np.argsort(members)
    members = members[order]
    same = np.flatnonzero(members[1:] == members[:-1])
    if len(same):
        a, b = owners[order[same]], owners[order[same + 1]]
        found.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0))


def stars(pairs: np.ndarray) -> dict[int, int]:
    """The smallest member of each pair's group, by member."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for a, b in pairs.tolist():
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {x: top(x) for x in list(root)}


def enough_bits(n_rows: int, half: int) -> int:
    """Leading bits by which ``n_rows`` fingerprints fall into shares that a task can hold."""
    bits = 12
    while bits < 32 and n_rows * len(flips(bits, half)) >> (bits - BUCKETS_BITS) > SHARE_ROWS:
        bits += 1
    return bits


def links(fps: DataFrame, radius: int = 4, bucket_bits: int = 12) -> DataFrame:
    """Links ``a``, ``b`` that join exactly the fingerprints within ``radius`` bits into groups.

    ``fps`` has one column of distinct 64-bit fingerprints.  An even radius makes all
    fingerprints of a meeting link with each other, so a chain through them loses nothing and a
    large group never yields all its pairs.  More ``bucket_bits`` make smaller and more tasks."""
    if radius % 2 or not 0 < bucket_bits < 64:
        raise ValueError("radius must be even, and bucket_bits between 1 and 63")
    half, rest = radius // 2, 64 - bucket_bits

    def run(table: pa.Table) -> pa.Table:
        own, mask = (table[c].to_numpy().view(np.uint64) for c in ("fp", "mask"))
        found: list[np.ndarray] = []
        meetings(own, own ^ (mask << np.uint64(rest)), half - np.bitwise_count(mask).astype(int), rest, found)
        pairs = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
        pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= radius]
        star = np.array([x for x in stars(pairs).items() if x[0] != x[1]], np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": star[:, 0], "b": star[:, 1]})

    masks = F.array(*[F.lit(int(m)).cast("long") for m in flips(bucket_bits, half)])
    reached = fps.toDF("fp").select("fp", F.explode(masks).alias("mask"))
    bucket = F.shiftrightunsigned("fp", rest).bitwiseXOR(F.col("mask"))
    return reached.groupBy(F.shiftright(bucket, BUCKETS_BITS).alias("part")).applyInArrow(run, "a bigint, b bigint").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) of all nodes in ``edges``.

    Alternates two steps that tie each node's neighbours to the smallest of them, first the
    larger neighbours, then the others, until nothing changes.  Each step is two hash
    aggregations and a join, staged on shared storage; no node's neighbours are gathered."""
    def tie(e: DataFrame, larger: bool) -> DataFrame:
        # (u, v): v is a neighbour of u on the side in question
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = (both if larger else both.filter("v < u")).groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        out = both.filter("v > u" if larger else "v < u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not larger:
            out = out.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return out.filter("a != b").distinct()

    def state(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = cut_lineage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now = state(edges)
    while now[0]:
        edges = cut_lineage(tie(tie(edges, True), False))
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Texts link if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest id reachable over links, the row's own included.  Null and empty texts have
    fingerprint zero and link like any other.  Rows that repeat an id stay; a group that has
    null ids only gets a null."""
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = components(links(first.select("fingerprint"), radius, enough_bits(rows.count(), radius // 2)))
    linked = groups.join(first, groups["node"] == first["fingerprint"]).select("node", "root", "first_id")
    least = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    of_linked = linked.join(least, "root").select(F.col("node").alias("fingerprint"), "least_id")
    of_all = first.join(of_linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return rows.join(of_all, "fingerprint").select("doc_id", "fingerprint", "component_id")
