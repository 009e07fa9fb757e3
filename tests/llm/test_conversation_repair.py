"""Repairs against the cheapest of all edits, by trying them out on small made-up conversations."""

import random
import re
from itertools import product

from tarmac.llm.conversation_repair import cheapest_edits, faults, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")


def best_by_trial(initials, fault, most_inserts=4):
    """Every audit with its cost: rows are kept, deleted or get another role, with inserts between."""
    best = None
    for edits in product("DKR", repeat=len(initials)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, fault)):
            continue
        base = sum({"D": 3, "K": 0, "R": 2}[e] + (e != "D" and f == "truncated") for e, f in zip(edits, fault))
        for gaps in product(range(3), repeat=len(initials) + 1):
            if sum(gaps) > most_inserts:
                continue
            audit = "I" * gaps[0] + "".join(e + "I" * g for e, g in zip(edits, gaps[1:]))
            left = iter(initials)
            roles = [[r] if e == "K" else "ua" for e in audit for r in [None if e == "I" else next(left)] if e != "D"]
            if any(SOUND.match("".join(x)) for x in product(*roles)):
                best = min(best or (base + 2 * sum(gaps), audit), (base + 2 * sum(gaps), audit))
    return best


def test_the_agenda_finds_the_cheapest_repair():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(0, 4)
        initials, fault = rng.choices("suaux", k=n), rng.choices(["", "", "truncated", "blank", "duplicate"], k=n)
        cost, edits = cheapest_edits(initials, fault)
        assert (cost, "".join(e for e, _ in edits)) == best_by_trial(initials, fault), (initials, fault)


def test_faults_are_the_first_of_each_row():
    rows = [("user", "Hi."), ("user", "Hi."), ("user", " \n"), ("user", " \n"), ("assistant", "Hi"), ("assistant", "So!  ")]  # made up
    assert faults(rows) == ["", "duplicate", "blank", "blank", "truncated", ""]


def test_conversations_of_a_table(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello?", 0), (1, 4, "assistant", "Yes.", 0),  # all made up
            (2, None, "assistant", "So.", 0), (2, 3, "user", "Well", 0), (3, 0, None, None, 0), (None, 0, "user", "A.", 0), (None, 1, "assistant", "B.", 0)]
    rows += [(4, t, ("user", "assistant")[t % 2], f"{t} word.", 0) for t in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost int")
    got = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    assert (got[1]["gaps"], got[1]["audit"], got[1]["cost"]) == (2, "KKK", 0)
    assert (got[2]["truncated"], got[2]["illegal"], got[2]["audit"], got[2]["cost"]) == (1, 0, "IKD", 5)
    assert (got[3]["blank"], got[3]["audit"], list(got[3]["repaired"])) == (1, "D", [])
    assert [r["text"] for r in got[None]["repaired"]] == ["A.", "B."]
    assert got[4]["audit"] == "K" * 3000 and got[4]["cost"] == 0
    assert repair_conversations(turns.filter("false")).count() == 0
