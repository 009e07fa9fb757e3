"""Benchmark decontamination: passages of benchmark items in documents.

Windows of an item's size get a SimHash fingerprint.  A multi-index over fingerprint blocks finds
every item within the radius, and the weighted similarity of the five-word shingles decides.  A
window that shares no shingle with any item has similarity zero, so only windows that hold one
are fingerprinted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Fingerprints have eight blocks; within 23 bits, some block differs in two bits at most.
RADIUS, BLOCK_BITS = 23, 2
#: Upper-case letters to lower case; other ASCII characters than letters and digits to blanks.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, valid in this process."""
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = (out ^ h[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` hashes from each start."""
    bits = np.unpackbits(hashes.byteswap().view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    majority = 2 * (sums[starts + size] - sums[starts]) > size
    return np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64)


class ItemIndex:
    """Benchmark items by shingle, and by fingerprint block."""

    def __init__(self, texts: list[bytes]):
        self.words = [words_of(t) for t in texts]
        self.shingle = [min(SHINGLE_WORDS, len(w)) for w in self.words]
        self.sizes: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        self.shingles = [shingle_counts(w, k) for w, k in zip(self.words, self.shingle)]
        self.prints = np.zeros(len(texts), np.uint64)
        self.of_size: dict[int, list[int]] = defaultdict(list)
        for i, (words, k) in enumerate(zip(self.words, self.shingle)):
            if not words:
                continue
            hashes = shingle_hashes(words, k)
            for h in hashes.tolist():
                self.sizes[k][h].add(len(words))
            self.prints[i] = window_fingerprints(hashes, np.array([0]), len(hashes))[0]
            self.of_size[len(words)].append(i)
        self.blocks: dict[tuple[int, int, int], np.ndarray] = {}
        self.seen = {k: np.zeros(1 << 20, bool) for k in self.sizes}  # by the leading 20 bits of the hash
        for k, known in self.sizes.items():
            self.seen[k][[h >> 44 for h in known]] = True

    def block(self, size: int, place: int, value: int) -> np.ndarray:
        """Items of ``size`` words whose fingerprint has nearly ``value`` as its byte at ``place``."""
        if (size, place, value) not in self.blocks:
            items = np.array(self.of_size[size], np.int32)
            own = (self.prints[items] >> np.uint64(56 - 8 * place)).astype(np.uint8)
            self.blocks[size, place, value] = items[np.bitwise_count(own ^ np.uint8(value)) <= BLOCK_BITS]
        return self.blocks[size, place, value]

    def near(self, size: int, fingerprint: int) -> list[int]:
        """Items of ``size`` words within the radius."""
        found = np.concatenate([self.block(size, b, value) for b, value in enumerate(fingerprint.to_bytes(8, "big"))])
        return np.unique(found[np.bitwise_count(self.prints[found] ^ np.uint64(fingerprint)) <= RADIUS]).tolist()

    def matches(self, text: bytes, least: float) -> dict[int, tuple[float, int, int]]:
        """Similarity, first word and words of the best window for each item found in ``text``."""
        words, best = words_of(text), {}
        for k, known in self.sizes.items():
            hashes = shingle_hashes(words, k)
            starts = defaultdict(set)
            for p in np.flatnonzero(self.seen[k][hashes >> np.uint64(44)]).tolist():
                for size in known.get(int(hashes[p]), ()):
                    starts[size].update(range(max(0, p + k - size), min(p, max(0, len(words) - size)) + 1))
            for size, at in starts.items():
                at, n = np.array(sorted(at)), min(size, len(words))
                for start, value in zip(at.tolist(), window_fingerprints(hashes, at, n - k + 1).tolist()):
                    if near := self.near(size, value):
                        own = shingle_counts(words[start:start + n], k)
                        for i in near:
                            if (s := similarity(own, self.shingles[i])) >= least and s > best.get(i, (0,))[0]:
                                best[i] = (s, start, n)
        return best


def shingle_counts(words: list[bytes], size: int) -> Counter:
    return Counter(zip(*(words[k:] for k in range(size))))


def similarity(a: Counter, b: Counter) -> float:
    """Common shingles over all shingles, each weighted by how often it occurs."""
    common = sum(min(n, b[x]) for x, n in a.items() if x in b)
    return common / (a.total() + b.total() - common)


def in_blocks(items: Iterable, most_bytes: int) -> Iterator[list]:
    """``items`` (id and text) in lists of about ``most_bytes`` of text."""
    block, size = [], 0
    for item in items:
        block.append(item)
        size += len(item[1])
        if size >= most_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least: float = 0.8,
                      block_bytes: int = 16_000_000) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``,
    ``similarity``, ``first_word`` and ``words`` of the best window.

    Case, punctuation and white space don't count.  Items and documents without words match
    nothing; items of under five words count as one shingle.  Rows that repeat an id give rows
    each.  The benchmark is read in blocks of about ``block_bytes``, each held against all documents."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.coalesce(item_text_col, F.lit("")).cast("binary").alias("text"))
    names = ["doc_id", "item_id", "similarity", "first_word", "words"]
    types = [rows.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString(), "double", "bigint", "bigint"]

    def search(block):
        ids, texts = [r[0] for r in block], [bytes(r[1]) for r in block]

        def run(batches):
            index = ItemIndex(texts)
            for b in batches:
                out = [(d, ids[i], *m) for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
                       for i, m in index.matches(t, least).items()]
                if out:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out])
        return rows.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in zip(names, types)))

    found = [search(block) for block in in_blocks(items.toLocalIterator(), block_bytes)] or [search([])]
    return reduce(DataFrame.unionAll, found)
