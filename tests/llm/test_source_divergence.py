"""Source divergence against a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

from tarmac.llm import source_divergence

LETTERS = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text in rows:
        terms = LETTERS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        groups = {s: share(c) for (g, s), c in counts.items() if g == lang}
        whole = share(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for s, p in groups.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, q in groups.items() if o != s]
            terms = [(p[t] - whole[t], t) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, v, i + 1) for i, (v, item) in enumerate(ranked)}
    return out


def test_all_pairs_and_terms_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", 64)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeÄéx", k=rng.randint(1, 3))) for _ in range(300)]
    rows = [(i, rng.choice(["en", "en", "de", None]), rng.choice("abcd"), " 7,".join(rng.choice(words[:rng.choice([9, 300])]) for _ in range(rng.randint(0, 90))))
            for i in range(400)] + [(400, "fr", "a", "One Two"), (401, "fr", None, None), (402, "fr", "b", "")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    got = source_divergence.source_divergence(df, min_documents=12, top_terms=7).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(rows, 12, 7)
    assert {r["value"] for r in got if r["lang"] == "fr"} == {0}


def test_odd_and_empty_tables(odd_docs, no_docs):
    audit = lambda d: source_divergence.source_divergence(d, lang_col="words", min_documents=1)
    assert audit(no_docs).count() == 0
    assert {(r["source"], r["item"]) for r in audit(odd_docs).filter("part = 'pair'").collect()} == {(a, b) for a in ("", *"abc") for b in ("", *"abc") if a != b} - {("", "")}
