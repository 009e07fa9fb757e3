"""Similar texts against a comparison of all pairs."""

import random
import re

from tarmac.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, words, percent):
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and sets[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def check(spark, texts, words=5, percent=80):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = shingle_join.similar_documents(df, words=words, percent=percent).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain(texts, words, percent)


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + rng.randint(0, 2)] = rng.choices("ABCDEFGH", k=rng.randint(0, 2))
    return " ".join(out)


def test_families_of_near_copies(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = rng.choices([f"w{i}" for i in range(rng.choice([40, 4000]))], k=rng.randint(8, 200))
        texts += [edited(rng, base, rng.randint(0, 7)) for _ in range(rng.randint(1, 40))]
    check(spark, [*texts, *texts[:9], "One two", "one  TWO\n", "one", "", " ", None])


def test_short_sets_with_many_close_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BROADCAST_KEYS", 0)  # texts are shuffled
    rng = random.Random(4)
    check(spark, [" ".join(rng.choices("abcdefg", k=rng.randint(1, 12))) for _ in range(250)], words=1, percent=75)


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert shingle_join.similar_documents(no_docs).count() == 0
    got = shingle_join.similar_documents(odd_docs).collect()
    assert len(got) == 10 and [r["component_id"] for r in got if r["doc_id"] == 2] == [1]
    assert {(r["doc_id"], r["component_id"]) for r in got if not r["n_shingles"]} == {(3, 3), (4, 4), (5, 5)}
