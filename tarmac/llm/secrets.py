"""Secret scan: fixed patterns, and formats learned from the credentials those patterns find.

Each kind's credentials form a prefix tree over character classes.  States whose continuations
don't differ significantly are merged, which leaves a small probabilistic automaton.  All other
credential-like strings are scored by their likelihood under the automata.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage

PATTERNS = {
    "assign": re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"(?<![0-9a-f])([0-9a-f]{16,})"),
}
LEAST = {"assign": 12, "access": 18, "hex": 16}
#: Any run as long as the shortest credential; how likely it is decides.  "=" may only end one.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))


def find(text: str) -> list[dict]:
    """The pattern matches in ``text``, then the other candidates, as spans in code points."""
    low = text.lower()
    spans = []
    for kind, pattern in PATTERNS.items():
        if kind == "assign" and not any(w in low for w in ("passw", "secret", "token", "api")):
            continue
        spans += [{"kind": kind, "start": m.start(), "end": m.end(), "value": m[1]}
                  for m in pattern.finditer(text) if len(m[1]) >= LEAST[kind]]
    taken, at, reach = sorted((s["start"], s["end"]) for s in spans), 0, 0
    for m in CANDIDATE.finditer(text):  # both in order of start; reach: the furthest end so far
        while at < len(taken) and taken[at][0] < m.end():
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= m.start():
            spans.append({"kind": "", "start": m.start(), "end": m.end(), "value": m[0]})
    return spans


def symbols(value: str) -> str:
    """Character classes: digits 0, letters a to f in either case, other letters, marks as such."""
    return re.sub("[g-z]", "z", re.sub("[G-Z]", "Z", re.sub("[a-f]", "a", re.sub("[A-F]", "A", re.sub("[0-9]", "0", value)))))


class Automaton:
    """Probabilistic automaton merged from the prefix tree of ``values``."""

    def __init__(self, values: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]
        for v in values:
            s = 0
            for c in [*symbols(v), ""]:  # "": the end
                self.count[s][c] += 1
                if c:
                    if c not in self.next[s]:
                        self.next[s][c] = len(self.next)
                        self.next.append({})
                        self.count.append(defaultdict(int))
                    s = self.next[s][c]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.merge_states()

    def alike(self, a: int, b: int) -> bool:
        """Whether no continuation's share differs by more than chance, here or further on."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            far = self.bound * (n ** -0.5 + m ** -0.5)
            if any(abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > far for c in {**self.count[a], **self.count[b]}):
                return False
            todo += [(self.next[a][c], t) for c, t in self.next[b].items() if c in self.next[a]]
        return True

    def fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            for c, n in self.count[b].items():
                self.count[a][c] += n
            for c, t in self.next[b].items():
                if c in self.next[a]:
                    todo.append((self.next[a][c], t))
                else:
                    self.next[a][c] = t

    def merge_states(self) -> None:
        kept = [0]
        while True:
            edge = next(((s, c, t) for s in kept for c, t in sorted(self.next[s].items()) if t not in kept), None)
            if not edge:
                return
            s, c, t = edge
            same = next((r for r in kept if self.alike(r, t)), None)
            if same is None:
                kept.append(t)
            else:
                self.next[s][c] = same
                self.fold(same, t)

    def score(self, value: str) -> float:
        """Mean log-likelihood of a symbol; continuations never seen count as one in a thousand."""
        s, total, text = 0, 0.0, symbols(value)
        for c in [*text, ""]:
            n = sum(self.count[s].values()) if s is not None else 0
            seen = self.count[s].get(c, 0) if n else 0
            total += math.log(seen / n if seen else 1e-3)
            s = self.next[s].get(c) if s is not None and c else None
        return total / (len(text) + 1)


def accepted(spans: list[dict], automata: list[tuple[Automaton, float]]) -> list[dict]:
    """Pattern matches, and the other candidates that an automaton finds likely enough."""
    return [s | {"kind": s["kind"] or "format"} for s in spans
            if s["kind"] or any(a.score(s["value"]) >= least for a, least in automata)]


def scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and all candidate ``spans`` of each row, on shared storage."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(map(find, b.column(1).to_pylist()), SPAN_TYPE)], ["doc_id", "spans"])
    return cut_lineage(rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}"))


def learn(found: DataFrame, sample: int = 500, rejected_share: float = 0.02) -> list[tuple[Automaton, float]]:
    """An automaton for each kind, from up to ``sample`` of its credentials in ``found``, and the
    score that all but ``rejected_share`` of held-out credentials reach."""
    known = found.select(F.explode("spans").alias("s")).select("s.kind", "s.value").filter("kind != ''").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    labelled = defaultdict(list)
    for r in known.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample).orderBy("kind", "n").collect():
        labelled[r["kind"]].append(r["value"])
    automata = []
    for values in labelled.values():
        if len(values) > 1:
            a = Automaton([v for i, v in enumerate(values) if i % 5])
            scores = sorted(map(a.score, values[::5]))
            automata.append((a, scores[int(rejected_share * len(scores))]))
    return automata


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end and value; code points, end exclusive) of each row.

    Kinds ``assign``, ``access`` and ``hex`` are pattern matches; ``format`` are strings as likely
    as credentials.  A null text counts as empty; each row gets its own result even if ids repeat."""
    found = scan(docs, id_col, text_col)
    automata = learn(found)

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([accepted(x, automata) for x in b.column(1).to_pylist()], SPAN_TYPE)], ["doc_id", "spans"])
    return found.mapInArrow(run, found.schema)


def redacted(text: str, spans: list[dict]) -> str:
    """``text`` with each secret's value replaced by ``[SECRET]``; overlapping ones give one mark."""
    out, at = [], 0
    for a, b in sorted((s["end"] - len(s["value"]), s["end"]) for s in spans):
        if a >= at:
            out += [text[at:a], "[SECRET]"]
        at = max(at, b)
    return "".join(out) + text[at:] if out else text


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced; null texts stay null."""
    automata = learn(scan(docs, id_col, text_col))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, accepted(find(t), automata)), na_action="ignore")
    return docs.withColumn(text_col, clean(text_col))
