"""Repeated passages, found by a distributed merge sort of suffixes.

Suffixes are sorted only from anchors: the 16 bytes of a passage with the smallest hash.  Equal
passages have the same anchor at the same place, so an anchor's suffix, with the bytes before it,
stands for all passages around it.  Anchors that only one text has can't be in a repeat; a census of
their hashes leaves them out first.  Each task sorts its suffixes into runs.  A run is front-coded: an
entry says how many bytes it shares with the one before and has only the others.  Runs are exchanged
by anchor and merged in a loser tree that knows how much of each entry equals the last
one put out, so no byte known to be equal is compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of an anchor, as a power of two, and the low bits of a hash that hold its place.
ANCHOR_BITS, PLACE_BITS = 4, 22
#: The low bits of a repeated stretch that hold its length; the others hold where it begins.
LENGTH_BITS = 10
ANCHOR = 1 << ANCHOR_BITS
#: Bytes of text searched for anchors at once, sorted into one run, and merged by one task.
PIECE_BYTES, RUN_BYTES, PART_BYTES = 1 << 17, 24_000_000, 16_000_000
LAST_ID = 2 ** 63 - 1
RUN = pa.schema([("part", pa.int64()), ("entries", pa.int64()), ("packed", pa.list_(pa.binary())), ("done", pa.list_(pa.binary()))])
RUN_SQL = "part bigint, entries bigint, packed array<binary>, done array<binary>"
FOUND_SQL = "id bigint, of bigint, value bigint"
ZSTD = pa.Codec("zstd")


class Entry:
    """A run's current suffix; ``known`` bytes of it equal the last suffix put out."""

    __slots__ = ("known", "key", "at", "rest")

    def __init__(self, rest: Iterator[tuple[int, bytes, int]]):
        self.rest, self.key = rest, b""

    def advance(self) -> Entry | None:
        """The next suffix of the run: its front code is what it shares with the one put out."""
        for self.known, tail, self.at in self.rest:
            self.key = self.key[:self.known] + tail
            return self
        return None


def play(a: Entry | None, b: Entry | None) -> tuple[Entry | None, Entry | None]:
    """The smaller and the larger suffix.  Only where both share as much with the last one put out
    are bytes compared, from there on."""
    if not a or not b:
        return a or b, None
    if a.known != b.known:
        return (a, b) if a.known > b.known else (b, a)
    n, x, y, end = a.known, a.key, b.key, len(a.key)
    while n < end and x[n] == y[n]:
        n += 1
    first, other = (a, b) if n == end or x[n] < y[n] else (b, a)
    other.known = n
    return first, other


def merged(runs: list[Iterator]) -> Iterator[tuple[int, int]]:
    """All entries in order: bytes shared with the one before, and the entry's number."""
    width = 1 << max(0, len(runs) - 1).bit_length()
    entries = [e.advance() for e in map(Entry, runs)] + [None] * (width - len(runs))
    for e in filter(None, entries):
        e.known = 0
    losers: list[Entry | None] = [None] * width
    source = {id(e): i for i, e in enumerate(entries) if e}
    row, first = entries, width
    while len(row) > 1:  # the first round
        first //= 2
        games = [play(a, b) for a, b in zip(row[::2], row[1::2])]
        losers[first:2 * first] = [g[1] for g in games]
        row = [g[0] for g in games]
    best = row[0]
    while best:
        yield best.known, best.at
        node, best = (source[id(best)] + width) // 2, best.advance()
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def anchored(texts: list[bytes], size: int, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of all passages of ``size`` bytes, some pieces of text at a time: text number and hash.

    With ``wanted``, sorted hashes, only those anchors, and also their place, first and last passage
    start (as bytes before it) and the bytes around it, zero outside the anchor's passages."""
    before = size - ANCHOR
    cuts = [(i, a) for i, t in enumerate(texts) for a in range(0, len(t) - size + 1, PIECE_BYTES)]
    group, total = [], 0
    for n, (i, a) in enumerate(cuts):
        group.append((i, a, texts[i][a:a + PIECE_BYTES + size - 1]))
        total += len(group[-1][2])
        if total < PIECE_BYTES and n + 1 < len(cuts):
            continue
        data = np.frombuffer(b"".join([bytes(before), *(g[2] for g in group), bytes(size)]), np.uint8)
        h = data[before:].astype(np.uint64)
        for k in range(ANCHOR_BITS):
            h = (h[:-(1 << k)] * np.uint64(0x9E3779B97F4A7C15)) ^ h[1 << k:]
            h ^= h >> np.uint64(29)
            h *= np.uint64(0xBF58476D1CE4E5B9)
        h = (h >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(h), dtype=np.uint64)
        span = 1
        while 2 * span <= before + 1:  # smallest of the hashes in each passage; the first of equal ones
            h, span = np.minimum(h[:-span], h[span:]), 2 * span
        if before + 1 > span:
            h = np.minimum(h[:span - before - 1], h[before + 1 - span:])
        lengths = np.array([len(g[2]) for g in group])
        begin, counts = np.cumsum(lengths) - lengths, lengths - size + 1
        piece = np.repeat(np.arange(len(group)), counts)
        start = np.arange(len(piece)) + np.repeat(begin - np.cumsum(counts) + counts, counts)
        own = h[start]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        last = np.append(first[1:], len(own)) - 1
        text, offset = np.array([g[0] for g in group]), np.array([g[1] for g in group])
        value = (own[first] >> np.uint64(PLACE_BITS)).astype(np.int64)
        group, total = [], 0
        if wanted is None:
            yield text[piece[first]], value
            continue
        known = wanted[np.minimum(np.searchsorted(wanted, value), len(wanted) - 1)] == value
        first, last, value = first[known], last[known], value[known]
        place = (own[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        far, near, piece = place - start[first], place - start[last], piece[first]
        around = np.lib.stride_tricks.sliding_window_view(data, before + size)[place]
        column = np.arange(before + size)
        around = around * ((column >= (before - far)[:, None]) & (column < (before - near + size)[:, None]))
        yield text[piece], value, place - begin[piece] + offset[piece], far, near, around


def pack(values: np.ndarray, kind: str) -> bytes:
    return ZSTD.compress(values.astype(kind).tobytes(), asbytes=True)


def unpack(data: bytes, kind: str, count: int) -> np.ndarray:
    return np.frombuffer(ZSTD.decompress(data, count * np.dtype(kind).itemsize, asbytes=True), kind)


def census(texts: list[bytes], ids: np.ndarray, marks: np.ndarray, size: int, parts: int) -> Iterator[dict]:
    """The hashes of the anchors in ``texts`` for each part, with one text that has it.  Where several
    texts here have it, the others are known to share it already (``done``)."""
    found = list(anchored(texts, size))
    if not found:
        return
    text, value = map(np.concatenate, zip(*found))
    order = np.lexsort((text, value, value % parts))
    text, value = text[order], value[order]
    again = value[1:] == value[:-1]
    new = ~np.append(False, again & (text[1:] == text[:-1]))
    text, value = text[new], value[new]
    head = np.append(True, value[1:] != value[:-1])
    shared = ~head | np.append(~head[1:], False)
    part = value % parts
    for run in np.split(np.arange(len(value)), np.flatnonzero(np.diff(part)) + 1):
        own, local = run[head[run]], run[shared[run]]
        used, number = np.unique(text[own], return_inverse=True)
        yield {"part": int(part[run[0]]), "entries": len(own), "packed": [pack(np.diff(value[own], prepend=0), "<i8"), pack(number, "<i4"), ids[used].tobytes(), marks[used].tobytes()],
               "done": [pack(x, "<i8") for x in (ids[text[local]], marks[text[local]], value[local])] + [str(len(local)).encode()]}


def shared_anchors(runs: list[dict]) -> pa.Table:
    """One row for each anchor of a document that other texts have too."""
    sent, found = [], []
    for r in runs:
        n, p = r["entries"], r["packed"]
        number = unpack(p[1], "<i4", n)
        sent.append((np.frombuffer(p[2], "<i8")[number], np.frombuffer(p[3], "<i8")[number], np.cumsum(unpack(p[0], "<i8", n))))
        found.append(tuple(unpack(x, "<i8", int(r["done"][3])) for x in r["done"][:3]))
    doc, mark, value = map(np.concatenate, zip(*sent))
    _, number, count = np.unique(value, return_inverse=True, return_counts=True)
    several = count[number] > 1
    return pa.table([*map(np.concatenate, zip(*found, (doc[several], mark[several], value[several])))], ["id", "of", "value"])


def sorted_runs(texts: list[bytes], ids: np.ndarray, marks: np.ndarray, wanted: np.ndarray, size: int, parts: int) -> Iterator[dict]:
    """The sorted, front-coded suffixes of ``texts`` from ``wanted`` anchors, one run for each part.

    Of equal suffixes with equal surroundings only the smallest id's is sent; the others are known
    to be repeats already (``done``).  So a passage that many documents share is sent once a run."""
    found = list(anchored(texts, size, np.unique(wanted))) if len(wanted) else []
    if not sum(len(f[0]) for f in found):
        return
    text, value, place, far, near, around = map(np.concatenate, zip(*found))
    del found
    before, part, doc = size - ANCHOR, value % parts, ids[text]
    columns = [part.astype(">u4").view(np.uint8).reshape(-1, 4), around[:, before:], around[:, :before][:, ::-1], far[:, None].astype(np.uint8),
               near[:, None].astype(np.uint8), (doc.view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8").view(np.uint8).reshape(-1, 8)]
    rows = np.ascontiguousarray(np.concatenate(columns, axis=1))
    del around, columns
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    rows, text, place, far, near, part, doc = (x[order] for x in (rows, text, place, far, near, part, doc))
    differs = np.concatenate([[True], (rows[1:, :-8] != rows[:-1, :-8]).any(axis=1)])
    sent = doc == doc[np.flatnonzero(differs)][np.cumsum(differs) - 1]
    for run in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(part)) + 1):
        own, rest = run[sent[run]], run[~sent[run]]
        key = rows[own, 4:4 + size]
        unlike = key[1:] != key[:-1]
        shared = np.concatenate([[0], np.where(unlike.any(axis=1), unlike.argmax(axis=1), size)])
        used, number = np.unique(text[own], return_inverse=True)
        packed = [pack(shared, "u1"), pack(key[np.arange(size) >= shared[:, None]], "u1"), pack(rows[own, 4 + size:4 + size + before], "u1"),
                  pack(far[own], "u1"), pack(near[own], "u1"), pack(place[own], "<i4"), pack(number, "<i4"), ids[used].tobytes(), marks[used].tobytes()]
        done = [ids[text[rest]], marks[text[rest]], place[rest] - far[rest], place[rest] - near[rest] + size]
        yield {"part": int(part[run[0]]), "entries": len(own), "packed": packed, "done": [pack(x, "<i8") for x in done] + [str(len(rest)).encode()]}


def front_codes(shared: np.ndarray, tails: bytes, size: int, first: int) -> Iterator[tuple[int, bytes, int]]:
    at = 0
    for number, n in enumerate(shared.tolist(), first):
        yield n, tails[at:at + size - n], number
        at += size - n


def classes(shared: np.ndarray, least: int) -> np.ndarray:
    """Numbers the groups of sorted entries that share ``least`` bytes."""
    return np.cumsum(shared < least)


def repeats(order: np.ndarray, shared: np.ndarray, left: np.ndarray, far: np.ndarray, near: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """Which passages, by entry and bytes before the anchor, also start in a smaller id's document.

    ``order`` sorts the entries by suffix, ``shared`` says what each then shares with the one before.
    A passage repeats where both its parts, from the anchor on and before it, are equal."""
    width = left.shape[1] + 1
    flags = np.zeros((len(order), width + 1), bool)
    back = np.argsort(np.ascontiguousarray(left).view(f"S{width - 1}").ravel()) if width > 1 else np.arange(len(order))
    unlike = left[back[1:]] != left[back[:-1]]
    left_shared = np.concatenate([[-1], np.where(unlike.any(axis=1), unlike.argmax(axis=1), width - 1)])
    shared = np.concatenate([[-1], shared[1:]])
    most = np.empty((2, len(order)), np.int64)  # shared with the neighbour that is most alike
    for row, at, s in ((0, order, shared), (1, back, left_shared)):
        most[row, at] = np.maximum(s, np.append(s[1:], -1))
    may, a, b = most.sum(axis=0) >= size, np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    for d in range(width):
        own = np.flatnonzero(may & (near <= d) & (d <= far))
        if len(own) < 2:
            continue
        a[order], b[back] = classes(shared, size - d), classes(left_shared, d)
        passage = a[own] * (len(order) + 1) + b[own]
        by = np.argsort(passage, kind="stable")
        passage, own = passage[by], own[by]
        begin = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
        least = np.minimum.reduceat(doc[own], begin)
        flags[own, d] = doc[own] > np.repeat(least, np.diff(np.append(begin, len(own))))
    return flags


def merge_part(runs: list[dict], size: int) -> pa.Table:
    """One row for each repeated stretch that a part's runs show: where it begins, and its length."""
    before, first, streams, columns = size - ANCHOR, 0, [], []
    found = []
    for r in runs:
        n, p = r["entries"], r["packed"]
        shared = unpack(p[0], "u1", n)
        tails = unpack(p[1], "u1", n * size - int(shared.sum(dtype=np.int64))).tobytes()
        streams.append(front_codes(shared, tails, size, first))
        number = unpack(p[6], "<i4", n)
        columns.append((unpack(p[2], "u1", n * before).reshape(n, before), unpack(p[3], "u1", n), unpack(p[4], "u1", n), unpack(p[5], "<i4", n).astype(np.int64),
                        np.frombuffer(p[7], "<i8")[number], np.frombuffer(p[8], "<i8")[number]))
        first += n
        found.append(tuple(unpack(x, "<i8", int(r["done"][4])) for x in r["done"][:4]))
    left, far, near, place, doc, mark = map(np.concatenate, zip(*columns))
    merged_order = np.fromiter((x for pair in merged(streams) for x in pair), np.int64, 2 * first).reshape(-1, 2)
    flags = repeats(merged_order[:, 1], merged_order[:, 0], left, far, near, doc, size)
    edge = np.diff(flags.astype(np.int8), axis=1, prepend=0)
    (row, least), (_, most) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    found.append((doc[row], mark[row], place[row] - most + 1, place[row] - least + size))
    doc, mark, begin, end = map(np.concatenate, zip(*found))
    return pa.table([doc, mark, begin << LENGTH_BITS | end - begin], ["id", "of", "value"])


def covered(stretches: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` bytes lie in a stretch."""
    begins = stretches >> LENGTH_BITS
    ends = begins + (stretches & (1 << LENGTH_BITS) - 1)
    steps = np.bincount(begins, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:-1]) > 0


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) of each row.

    Removed is each byte in a passage of ``size`` bytes (16 to 200) that also starts in a document
    with a smaller id; passages are judged on the texts as they came.  Null ids count as the largest;
    rows that share an id are one document.  Null and empty texts stay empty."""
    if not ANCHOR <= size <= 200:
        raise ValueError(f"size must be between {ANCHOR} and 200")
    text = F.coalesce(text_col, F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("mark"))
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def in_runs(make):
        """Applies ``make`` to some RUN_BYTES of rows at a time."""
        def run(batches):
            held, total = [], 0
            for b in batches:
                for row in zip(*(c.to_pylist() for c in b.columns)):
                    held.append(row)
                    total += len(row[1])
                    if total >= RUN_BYTES:
                        yield from emit(held)
                        held, total = [], 0
            yield from emit(held)

        def emit(held):
            ids = np.array([LAST_ID if r[0] is None else r[0] for r in held], np.int64)
            for r in make([r[1] for r in held], ids, np.array([r[2] for r in held], np.int64), *([r[c] for r in held] for c in range(3, len(held[0]) if held else 3))):
                yield pa.RecordBatch.from_pylist([r], RUN)
        return run

    def suffixes(texts, ids, marks, anchors=()):
        wanted = [np.array(a, np.int64) for a in anchors if a]
        return sorted_runs(texts, ids, marks, np.concatenate(wanted) if wanted else np.zeros(0, np.int64), size, parts)

    def with_found(found):
        """The rows with what was found for them; both uses read one exchange of the texts."""
        lists = found.groupBy("id", "of").agg(F.collect_list("value").alias("found"))
        joined = rows.join(lists, (F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("id")) & (F.col("mark") == F.col("of")), "left")
        return joined.select("doc_id", "text", "mark", "found")

    def cut(batches):
        for b in batches:
            out = []
            for doc, text, found in zip(*(c.to_pylist() for c in b.columns)):
                gone = covered(np.array(found or [], np.int64), len(text))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int((gone[1:] > gone[:-1]).sum() + gone[:1].sum())
                out.append({"doc_id": doc, "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                                             ("n_spans", pa.int64()), ("kept", pa.binary())]))

    anchors = (rows.mapInArrow(in_runs(lambda *r: census(*r, size, parts)), RUN_SQL).groupBy("part")
               .applyInArrow(lambda table: shared_anchors(table.to_pylist()), FOUND_SQL))
    found = (with_found(anchors).mapInArrow(in_runs(suffixes), RUN_SQL).groupBy("part")
             .applyInArrow(lambda table: merge_part(table.to_pylist(), size), FOUND_SQL))
    return with_found(found).drop("mark").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
