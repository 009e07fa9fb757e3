"""Harmonic packing of tokenised documents into sequences of a fixed capacity.

A piece of class k has at most 1/k of the capacity, so k of them always fit: each class fills its
sequences with a fixed count, and each worker does so by itself.  Documents are cut into pieces
of exactly 1/k of the capacity until a short rest is left, so those sequences need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage

#: Rests up to 1/16 of the capacity aren't cut further; from 1/64 on, any that fit go together.
UNCUT, SMALL = 16, 64
#: Words whose ids a worker remembers, and texts whose new words it tokenises together.
KNOWN_WORDS, TEXTS = 1_500_000, 200
#: Bytes by what they stand for: a letter or digit, a blank, a stop or comma, another mark.
SHAPE = bytes(97 if b >= 128 or chr(b).isalnum() else 32 if chr(b).isspace() else 46 if chr(b) in ".," else 35 for b in range(256))
#: ASCII, and the two bytes of letters from À to ÿ.
WESTERN = bytes([*range(128), 0xC3, *range(0x80, 0xC0)])
#: Workers whose unfilled sequences are merged by one task.
MERGED_WORKERS = 64
PIECE = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECE_SQL = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordTokenizer:
    """Ids as little-endian 32-bit numbers, for tokenizers that drop white space and so treat each
    word between blanks by itself.  Ids of words seen before are looked up."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        ids = lambda *texts: [i for t in texts for i in self.tokenizer.encode(t, add_special_tokens=False).ids]
        self.folds = ids("Ab, cÉ. x") == ids("ab", ",", "cÉ", ".", "x")

    def words(self, text: bytes) -> list[bytes]:
        """The words of ``text``.  If the tokenizer ignores case and parts marks from words, so does
        this where it is safe: fewer different words are left to tokenise."""
        shape = text.translate(SHAPE) + b" "
        if (self.folds and b"#. " not in shape and b".. " not in shape and b"<|" not in text and not text.translate(None, WESTERN)
                and b"\xc3\x97" not in text and b"\xc3\xb7" not in text):
            text = text.lower()
            for end in (b". ", b", ", b".\n", b",\n"):
                text = text.replace(end, b" " + end)
        return text.split()

    def learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        ends = np.array(list(accumulate(len(t) + 1 for t in texts)))
        coded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        of_word = np.searchsorted(ends, np.array([a for a, _ in coded.offsets], np.int64), side="right")
        ids, cuts = np.array(coded.ids, "<u4"), np.searchsorted(of_word, np.arange(len(words) + 1))
        data = ids.tobytes()
        self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(words, cuts[:-1].tolist(), cuts[1:].tolist()))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        out = []
        for i in range(0, len(texts), TEXTS):
            words = [self.words(t) for t in texts[i:i + TEXTS]]
            if new := set().union(*words).difference(self.known):
                self.learn(list(new))
            out += [b"".join(map(self.known.__getitem__, w)) for w in words]
            if len(self.known) > KNOWN_WORDS:
                for w in new:
                    del self.known[w]
        return out


_TOKENIZERS: dict[str, WordTokenizer] = {}


def pieces(length: int, capacity: int) -> list[int]:
    """Lengths to cut a document into: whole capacities, then parts of exactly 1/k, then the rest."""
    out = [capacity] * (length // capacity)
    rest = length % capacity
    while rest * UNCUT > capacity:
        part = capacity // -(-capacity // rest)
        out.append(part)
        rest -= part
    return out + [rest] * (rest > 0)


class Sequences:
    """Open sequences by class.  ``add`` returns the rows of a sequence when it is full."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[dict]] = defaultdict(list)
        self.used: dict[int, int] = defaultdict(int)

    def close(self, rows: list[dict]) -> list[dict]:
        offset = 0
        for r in rows:
            r["sequence_id"], r["offset"] = self.next_id, offset
            offset += r["length"]
        self.next_id += 1
        return rows

    def add(self, row: dict) -> list[dict]:
        k = min(self.capacity // row["length"], SMALL)
        full = []
        if self.used[k] + row["length"] > self.capacity:  # only where any that fit go together
            full, self.open[k], self.used[k] = self.close(self.open[k]), [], 0
        self.open[k].append(row)
        self.used[k] += row["length"]
        if k < SMALL and len(self.open[k]) == k:
            full, self.open[k], self.used[k] = full + self.close(self.open[k]), [], 0
        return full

    def rest(self) -> list[dict]:
        return [r for rows in self.open.values() for r in rows]

    def close_all(self) -> list[dict]:
        """Pack what is left, at most one sequence for each class: longest first, where it fits."""
        bins: list[tuple[list[int], list[dict]]] = []
        for r in sorted(self.rest(), key=lambda r: -r["length"]):
            home = next((b for b in bins if b[0][0] >= r["length"]), None)
            if not home:
                bins.append(home := ([self.capacity], []))
            home[0][0] -= r["length"]
            home[1].append(r)
        return [r for _, rows in bins for r in self.close(rows)]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (its document's tokens before it), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Each document ends in ``end_id``; null and empty texts consist of it alone.  Each row is
    packed, also where ids are null or repeat.  The tokenizer must drop white space, and its file
    must be readable on the workers.  What a worker leaves unfilled, at most one sequence per
    class, is packed together with that of other workers."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
                       F.spark_partition_id().alias("worker"))
    end, kind = np.array([end_id], "<u4").tobytes(), rows.schema["doc_id"].dataType.simpleString()

    def batch(out: list[dict], id_type, worker: int) -> pa.RecordBatch:
        schema = pa.schema([("worker", pa.int32()), ("doc_id", id_type), *PIECE])
        return pa.RecordBatch.from_pylist([r | {"worker": worker} for r in out], schema)

    def fill(batches):
        if tokenizer_path not in _TOKENIZERS:
            _TOKENIZERS[tokenizer_path] = WordTokenizer(tokenizer_path)
        sequences, worker, id_type = None, 0, None
        for b in batches:
            if not b.num_rows:
                continue
            if not sequences:
                worker, id_type = b.column(2)[0].as_py(), b.schema.field(0).type
                sequences = Sequences(capacity, worker << 32)
            done = []
            for doc, ids in zip(b.column(0).to_pylist(), _TOKENIZERS[tokenizer_path].encode(b.column(1).to_pylist())):
                ids, start = ids + end, 0
                for n in pieces(len(ids) // 4, capacity):
                    done += sequences.add({"doc_id": doc, "start": start, "length": n, "ids": ids[4 * start:4 * (start + n)],
                                           "doc_tokens": len(ids) // 4})
                    start += n
            yield batch(done, id_type, worker)
        if sequences:
            yield batch(sequences.rest(), id_type, worker)

    def merge(table: pa.Table) -> pa.Table:
        first = (1 << 62) + (table["worker"][0].as_py() // MERGED_WORKERS << 32)
        sequences, done = Sequences(capacity, first), []
        for r in table.sort_by([("worker", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]).to_pylist():
            done += sequences.add(r)
        return pa.Table.from_pylist(done + sequences.close_all(), table.schema)

    schema = f"worker int, doc_id {kind}, {PIECE_SQL}"
    filled = cut_lineage(rows.mapInArrow(fill, schema))
    rest = filled.filter("sequence_id is null").groupBy(F.expr(f"worker div {MERGED_WORKERS}")).applyInArrow(merge, schema)
    return filled.filter("sequence_id is not null").unionByName(rest).drop("worker")
