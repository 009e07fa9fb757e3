"""Personal data against a plain reading of its patterns, on looser forms, and in very long texts.

All names, numbers and addresses here are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from tarmac.llm import personal_data as pd


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)


def is_card(digits):
    each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in each) % 10 == 0


def test_strict_spans_equal_a_plain_reading(spark):
    rng = random.Random(3)
    parts = ["a.b@c.de", "x@y", "1.2.3.4", "1.2.3.256", "10.0.0.1.9", "4539 1488 0343 6467", "4539148803436468", "+1 (555) 010-9999", "+12", "é 東", "@", "+", "7", ".", "-"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    number = lambda v: re.sub("[^0-9]", "", v)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: is_card(number(v))), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(number(v)) <= 15)]
    for r in pd.personal_data(frame(spark, texts)).collect():
        want = [(k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, texts[r["doc_id"]]) if ok(m.group())]
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "likely"] == want


def test_looser_forms_are_found_and_other_numbers_are_left(spark):
    rng = random.Random(5)
    n = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
    forms = {
        "strict phone": lambda: f"+1 555 {n(3)} {n(4)}", "strict mail": lambda: f"{word()}@{word()}.org",
        "phone": lambda: f"(555) {n(3)}-{n(4)}", "mail": lambda: f"{word()} at {word()} dot org",
        "date": lambda: f"20{n(2)}-0{rng.randint(1, 9)}-1{n(1)}", "amount": lambda: f"$ {rng.randint(1, 9)} {n(3)} {n(3)}.00", "id": lambda: n(9),
        "sentence": lambda: f"{word()} at {word()}. {word().title()}"}
    cases = [(kind, form()) for kind, form in forms.items() for _ in range(250)]
    got = pd.personal_data(frame(spark, [f"{word()} {word()}, {value} {word()}" for _, value in cases])).select("doc_id", F.size("spans").alias("n")).collect()
    share = {kind: sum(r["n"] > 0 for r in got if cases[r["doc_id"]][0] == kind) / 250 for kind in forms}
    assert share["strict phone"] == share["strict mail"] == 1
    assert min(share["phone"], share["mail"]) >= 0.9 and max(share[k] for k in ("date", "amount", "id", "sentence")) <= 0.02, share


def test_spans_clear_of_others(spark):
    rng = random.Random(7)
    span = lambda: (lambda a: ("k", a, a + rng.randint(1, 9), "v", "", ""))(rng.randint(0, 90))
    rows = [([span() for _ in range(rng.randint(0, 9))], [span() for _ in range(rng.randint(0, 4))]) for _ in range(200)]
    df = spark.createDataFrame(rows, f"a {pd.SPANS}, b {pd.SPANS}")
    for r in df.select("a", "b", pd.clear_of(F.col("a"), F.col("b")).alias("free")).collect():
        assert sorted(r["free"]) == sorted(x for x in r["a"] if not any(x["start"] < y["end"] and y["start"] < x["end"] for y in r["b"]))


def test_a_long_text_full_of_numbers(spark):
    text = " ".join(f"+1 555 {i:07d}, 10.0.{i % 256}.7, {i:09d} x{i}@mail.org" for i in range(40_000))
    start = time.monotonic()
    spans = pd.personal_data(frame(spark, [text, "x"])).orderBy("doc_id").first()["spans"]
    assert sum(s["kind"] != "likely" for s in spans) == 120_000 and all(text[s["start"]:s["end"]] == s["value"] for s in spans[::997])
    assert time.monotonic() - start < 90


def test_the_trees_learn_from_every_example(spark, monkeypatch):
    learned, fit = {}, pd.GBTClassifier.fit

    def noted(self, examples):
        learned.update(examples.groupBy("label").agg(F.sum("weight")).collect())
        return fit(self, examples)
    monkeypatch.setattr(pd.GBTClassifier, "fit", noted)
    text = " ".join(f"call +1 555 010 {i:04d} x on 2024-03-{i % 20 + 10} x" for i in range(100))
    pd.personal_data(frame(spark, [text] * 300)).count()
    assert learned[0.0] == learned[1.0] > 20_000 and learned[1.0] % 100 == 0
