"""Conversation repair: the cheapest edits that turn a damaged conversation into a well-formed one.

A well-formed conversation is empty, or an optional system row followed by user and assistant rows
in turn.  Rows are kept, given another role, deleted or inserted.  A state and the rows from some
row on form an item; an edit derives an item from the one after it.  Knuth's agenda finalises items
from the cheapest on until the whole conversation is derived.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: (state, role initial) -> state.  0: nothing yet, 1: system, 2: user, 3: assistant.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
LAST_MARK = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
OUTPUT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")
COUNTS = [c.split()[0] for c in OUTPUT.split(", ")[:6]]


def faults(rows: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): ``blank``, ``duplicate`` of an earlier row,
    ``truncated`` (no final mark), or nothing."""
    seen, found = set(), []
    for row in rows:
        last = LAST_MARK.search(row[1])
        found.append("blank" if not last else "duplicate" if row in seen else "" if last[1] in ".!?" else "truncated")
        seen.add(row)
    return found


def cheapest_edits(initials: list[str], fault: list[str]) -> tuple[int, list[tuple[str, str]]]:
    """Cost and (edit, role initial) of the cheapest repair; the edit's initial is K, R, D or I.

    Of equally cheap repairs, the one whose initials come first in ASCII order is taken.  In a
    state, an edit's initial fixes the state after it, so the order of whole audits is that of the
    first edit that differs.  A kept row may cost nothing, therefore the agenda takes items of equal
    cost by the number of rows they span: no edit leads back to an item before its own."""
    n = len(initials)
    agenda = [(0, 0, "", state, None, "") for state in COMPLETE]
    heapq.heapify(agenda)
    done: dict[tuple[int, int], tuple] = {}  # (rows spanned, state) -> cost, edit, role initial, item after it
    while (n, 0) not in done:
        cost, span, edit, state, after, role = heapq.heappop(agenda)
        if (span, state) in done:
            continue
        item = (span, state)
        done[item] = (cost, edit, role, after)
        leads = [(s, r) for (s, r), t in FOLLOWS.items() if t == state]
        for s, r in leads:
            if r in ROLES:
                heapq.heappush(agenda, (cost + INSERT, span, "I", s, item, r))
        if span < n:
            row = n - span - 1
            heapq.heappush(agenda, (cost + DELETE, span + 1, "D", state, item, ""))
            if fault[row] in ("", "truncated"):
                extra = TRUNCATED if fault[row] else 0
                for s, r in leads:
                    if r == initials[row]:
                        heapq.heappush(agenda, (cost + extra, span + 1, "K", s, item, r))
                    elif r in ROLES:
                        heapq.heappush(agenda, (cost + extra + REROLE, span + 1, "R", s, item, r))
    edits, item = [], (n, 0)
    while done[item][3] is not None:
        _, edit, role, item = done[item]
        edits.append((edit, role))
    return done[n, 0][0], edits


def repaired(turns: list[int | None], rows: list[tuple[str, str]]) -> dict:
    """Faults, cheapest repair and repaired rows of a conversation."""
    fault, initials = faults(rows), [role[:1] for role, _ in rows]
    cost, edits = cheapest_edits(initials, fault)
    out, left = [], iter(rows)
    for edit, initial in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            out.append({"role": role if edit == "K" else ROLES[initial], "text": text})
    known = {t for t in turns if t is not None}
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{k: fault.count(k) for k in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": "".join(e for e, _ in edits), "repaired": out}


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, missing turn numbers (``gaps``), ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (wrong order of roles) rows, ``cost`` and ``audit`` of
    the cheapest repair, and the ``repaired`` rows.

    Rows are taken by turn, null turns first, those of one turn by role and text.  A null role or
    text counts as one space; rows with a null id form a conversation.  A task holds one
    conversation at a time, as its result does."""
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        blank(role_col).alias("role"), blank(text_col).alias("text"))
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {OUTPUT}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found = ({"conv_id": i} | repaired([r[1] for r in g], [r[2:] for r in g])
                 for i, g in ((i, list(g)) for i, g in groupby(stream, itemgetter(0))))
        while some := list(islice(found, 500)):
            yield pa.RecordBatch.from_pylist(some, kind)

    kind = pa.schema([("conv_id", to_arrow_type(rows.schema["conv_id"].dataType)), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()),
                      ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)

