"""Interval overlaps and footer entries against all comparisons, on made-up rows."""

import datetime as dt
import random

from tarmac.operators import flight_ops, titles, web


def test_leaves_are_tagged_by_what_they_overlap(spark):
    rng = random.Random(1)
    day = lambda n: dt.date(2023, 11, 1) + dt.timedelta(days=n)
    spans = [(rng.randrange(150), rng.choice([-1, 0, 3, 40, 120])) for _ in range(300)]
    leaves = [(i, rng.randrange(12), rng.choice(["hr", "roster"]), day(s), day(s + n)) for i, (s, n) in enumerate(spans)]
    crew = [(rng.randrange(12), day(rng.randrange(200))) for _ in range(150)]
    got = {r["leave_id"]: r["assignment"] for r in flight_ops.leave_assignment(
        spark.createDataFrame(leaves, "leave_id long, employee_id long, source string, start_date date, end_date date"),
        spark.createDataFrame(crew, "employee_id long, programme_date date")).collect()}
    for i, who, source, a, b in leaves:
        flight = any(e == who and a <= d <= b for e, d in crew)
        duty = source != "roster" and any(e == who and s == "roster" and max(a, x) <= min(b, y) and x <= y for _, e, s, x, y in leaves) and a <= b
        assert got[i] == {(True, True): "Both", (False, True): "Roster", (True, False): "Programmed", (False, False): "Not Assigned"}[flight, duty]


def test_the_longest_of_thousands_of_entries_is_taken(spark):
    rng = random.Random(2)
    piece = lambda: "/" + "".join(rng.choices("ab-", k=rng.randint(1, 4)))
    nav = sorted({piece() + rng.choice(["", piece(), piece() + piece()]) for _ in range(6000)} | {"/"})
    paths = ["/", "x", *("".join(piece() for _ in range(rng.randint(1, 5))) for _ in range(400))]
    got = {r["path"]: r["nav_path"] for r in web.contained_entries(
        spark.createDataFrame([(p,) for p in paths], "path string"), spark.createDataFrame([(p, f"title {p}") for p in nav], "nav_path string, title string")).collect()}
    for p in paths:
        held = [n for n in nav if n in p and (n != "/" or p == "/")]
        assert got.get(p) == (min(held, key=lambda n: (-len(n), n)) if held else None)


def test_misspelt_titles_match_and_different_trainings_do_not(spark):
    names = ["Dangerous Goods", "Simulator Check", "Line Check", "First Aid", "Cabin Safety", "Crew Resource Management", "Recurrent Phase 1", "Recurrent Phase 2"]
    misspelt = {"Dangerous Gods": "Dangerous Goods", "Simulater Check": "Simulator Check", "First Aids": "First Aid", "Crew Ressource Management": "Crew Resource Management",
                "Recurent Phase 2": "Recurrent Phase 2", "Cabin Safety": "Cabin Safety", "Winter Operations": None, "Recurrent Phase 3": None, "Route Check": None, "": None, None: None}
    frame = lambda rows: spark.createDataFrame([(t,) for t in rows], "title string")
    got = {r["title"]: r["right_title"] for r in titles.similar_titles(frame(misspelt), frame([*names, None, ""])).collect()}
    assert got == {t: to for t, to in misspelt.items() if to}


def test_similar_titles_equal_a_comparison_of_all(spark):
    rng = random.Random(4)
    sides = [{"".join(rng.choices("ab ", k=rng.randint(1, 9))) for _ in range(80)} for _ in range(2)]
    pieces = lambda t: {f" {t} "[i:i + 3] for i in range(len(t))}
    want = {a: max(len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b)) for b in sides[1]) for a in sides[0]}
    got = titles.similar_titles(*(spark.createDataFrame([(t,) for t in s], "title string") for s in sides)).collect()
    assert {r["title"]: r["similarity"] for r in got} == {a: s for a, s in want.items() if s >= 0.5}
