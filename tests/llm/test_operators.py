"""Each operator against a plain version of its rule on small rows, and on odd and empty tables."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import (decontamination, jobs, license_scan, near_duplicates, packing, personal_data, quality_rules,
                        repeated_text, secrets, sharding, toxicity)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
WORD = r"[^\x20\x09-\x0D]+"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_near_duplicates_link_all_fingerprints_within_the_radius(spark):
    rng = random.Random(1)
    center = rng.getrandbits(64)
    near = [center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)]
    prints = sorted({*near, *(rng.getrandbits(64) for _ in range(60))})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    got = {r["node"]: r["root"] for r in near_duplicates.components(near_duplicates.links(df)).collect()}
    root = {p: p for p in signed}
    for _ in signed:
        for p in signed:
            root[p] = min(root[q] for q in signed if ((p ^ q) & (1 << 64) - 1).bit_count() <= 4)
    assert {p: got.get(p, p) for p in signed} == root


def test_shares_stay_small_as_fingerprints_grow():
    for n in (0, 10 ** 6, 10 ** 8, 10 ** 10):
        bits = near_duplicates.enough_bits(n, 2)
        assert bits >= 12 and n * len(near_duplicates.flips(bits, 2)) >> (bits - near_duplicates.BUCKETS_BITS) <= near_duplicates.SHARE_ROWS


def test_more_leading_bits_give_the_same_groups(spark):
    rng = random.Random(20)
    prints = {c ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for c in [rng.getrandbits(63) for _ in range(15)] for _ in range(6)}
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    groups = [{tuple(r) for r in near_duplicates.components(near_duplicates.links(df, bucket_bits=b)).collect()} for b in (12, 17)]
    assert groups[0] == groups[1] and groups[0]


def test_large_balls_are_split_without_losing_meetings(monkeypatch):
    rng = np.random.default_rng(2)
    fps = np.unique(rng.integers(0, 1 << 16, 80, dtype=np.uint64))
    pairs = []
    for rows in (4_000_000, 500):
        monkeypatch.setattr(near_duplicates, "BALL_ROWS", rows)
        found = []
        near_duplicates.meetings(fps, fps, np.full(len(fps), 2), 16, found)
        pairs.append(near_duplicates.stars(np.concatenate(found)))
    assert pairs[0] == pairs[1]


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "A b  c\td e\nF ü"
    words = re.findall(WORD, text.replace("A", "a").replace("F", "f"))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    assert near_duplicates.simhash(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.simhash(b" \n") == 0


def test_benchmark_items_are_found_with_small_edits(spark):
    rng = random.Random(3)
    items = [prose(rng, 60) for _ in range(20)] + ["one two", "", None]
    edited = items[1].split()
    edited[30] = "changed"
    docs = [prose(rng, 300), prose(rng, 90) + " " + items[0].upper() + ", " + prose(rng, 40), " ".join(edited), items[2][:100], "x one, two y", None]
    found = decontamination.benchmark_matches(docs_of(spark, docs), docs_of(spark, items), item_col="doc_id").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1), (4, 20)}
    assert next(r for r in found if r["doc_id"] == 1).asDict() == {"doc_id": 1, "item_id": 0, "similarity": 1.0, "first_word": 90, "words": 60}


def test_edited_benchmark_items_are_found_down_to_the_least_similarity(spark):
    rng = random.Random(18)
    words = prose(rng, 3000).split()
    items = [rng.choices(words, k=rng.randint(50, 200)) for _ in range(150)]
    docs, expected = [], {}
    for i, item in enumerate(items):
        copy = list(item)
        for p in rng.sample(range(len(item)), len(item) // 45):
            copy[p] = "changed"
        a, b = (Counter(zip(*(w[k:] for k in range(5)))) for w in (item, copy))
        if (a & b).total() >= 0.8 * (a | b).total():
            expected[i, i] = (a & b).total() / (a | b).total()
        docs.append(" ".join(rng.choices(words, k=30) + copy + rng.choices(words, k=30)))
    found = decontamination.benchmark_matches(docs_of(spark, docs), docs_of(spark, [" ".join(w) for w in items]), item_col="doc_id",
                                              block_bytes=20_000)
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()}
    assert len(expected) > 100 and set(expected) <= set(got) and all(got[k] >= s for k, s in expected.items())


def test_toxicity_separates_texts_it_has_not_seen(spark):
    rng = random.Random(4)  # "grumbleface" stands for an insult, made up for the test
    texts = [prose(rng, 60) + (" you grumbleface " + prose(rng, 20)) * (i % 4 == 0) for i in range(400)]
    labelled = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity(docs_of(spark, texts), labelled).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))


def test_secrets_learn_the_format_of_credentials(spark):
    rng = random.Random(5)  # all credentials are made up for the test
    key = lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    texts = [f"é {prose(rng, 5)} {key()} end" for _ in range(60)] + [f"our key ASIA{key()[4:]} here, not order-number-2024-of-may", 'Token: "abcd1234efgh5678"']
    rows = {r["doc_id"]: r["spans"] for r in secrets.secrets(docs_of(spark, texts)).collect()}
    assert all([s["kind"] for s in rows[i]] == ["access"] and texts[i][rows[i][0]["start"]:rows[i][0]["end"]] == rows[i][0]["value"] for i in range(60))
    assert [(s["kind"], s["start"]) for s in rows[60]] == [("format", 8)]
    assert [s["kind"] for s in rows[61]] == ["assign"]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs_of(spark, texts)).collect()}
    assert clean[61] == 'Token: "[SECRET]"' and clean[60].startswith("our key [SECRET] here, not order")


def test_short_credentials_after_other_words_are_scored(spark):
    rng = random.Random(19)  # all credentials are made up for the test
    key = lambda: "".join(rng.choices("ABCDEFGH", k=4) + rng.choices("0123456789", k=4) + rng.choices("ABCDEFGH", k=4))
    texts = [f"{prose(rng, 5)} token={key()} end" for _ in range(80)] + [f"pwd={key()} and internationally transcontinental"]
    last = {r["doc_id"]: r["spans"] for r in secrets.secrets(docs_of(spark, texts)).collect()}[80]
    assert [(s["kind"], s["start"], s["end"]) for s in last] == [("format", 4, 16)]


def test_candidates_are_those_that_no_pattern_covers():
    rng = random.Random(15)  # made-up strings; 30,000 of them take long if each is held against all others
    parts = [rng.choice(["".join(rng.choices("0123456789abcdef", k=20)), "".join(rng.choices("ABCxyz789", k=18)) + "7a", "token=abcdef123456+/x", "word"]) for _ in range(30_000)]
    for text in (" ".join(parts[:300]), " ".join(parts)):
        spans = secrets.find(text)
        if len(text) < 10_000:
            taken = [(s["start"], s["end"]) for s in spans if s["kind"]]
            assert [(s["start"], s["end"]) for s in spans if not s["kind"]] == [
                m.span() for m in secrets.CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, b in taken)]
    assert len(spans) > 20_000


def test_personal_data_follows_the_strict_patterns(spark):
    text = "é a.b@c.de._x@d.ef 1.2.3.4.5.6.7.8 300.1.1.1 or 4539 1488 0343 6467, 4539148803436468 +1 (555) 010-9999 x"  # made up
    spans = personal_data.personal_data(docs_of(spark, [text, None])).orderBy("doc_id").collect()
    got = [(s["kind"], text[s["start"]:s["end"]]) for s in spans[0]["spans"]]
    assert got == [("email", "a.b@c.de"), ("email", "._x@d.ef"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4539 1488 0343 6467"),
                   ("phone", "+1 (555) 010-9999")]
    assert spans[1]["spans"] == []


def test_repeated_passages_go_from_all_but_the_first_document(spark):
    rng = random.Random(10)
    shared = [prose(rng, 12) for _ in range(6)]
    texts = ["é".join(rng.choice([*shared, prose(rng, 6)]) for _ in range(rng.randint(0, 5))) for _ in range(80)]
    first = {}
    for i, t in enumerate(x.encode() for x in texts):
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    for r in repeated_text.without_repeats(docs_of(spark, texts).repartition(5)).collect():
        t = texts[r["doc_id"]].encode()
        gone = {p + k for p in range(len(t) - 49) if first[t[p:p + 50]] < r["doc_id"] for k in range(50)}
        assert bytes(r["kept"]) == bytes(b for p, b in enumerate(t) if p not in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(t), len(gone), sum(p - 1 not in gone for p in gone))


def test_repeated_passages_in_runs_of_one_byte_and_over_cuts(monkeypatch):
    rng = random.Random(11)
    shared = ["x" * 130, "\0" * 90, "ab" * 50, prose(rng, 30)]
    texts = [" ".join(rng.choice([*shared, prose(rng, 4)])[rng.randint(0, 20):] for _ in range(rng.randint(0, 5))).encode() for _ in range(120)]
    first = {}
    for i, t in enumerate(texts):
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 64)
    ids, parts, groups = np.arange(len(texts)), defaultdict(list), [slice(0, 40), slice(40, 41), slice(41, 120)]
    for g in groups:
        for r in repeated_text.census(texts[g], ids[g], ids[g], 50, 3):
            parts[r["part"]].append(r)
    anchors = np.concatenate([repeated_text.shared_anchors(p)["value"].to_numpy() for p in parts.values()])
    parts.clear()
    for g in groups:
        for r in repeated_text.sorted_runs(texts[g], ids[g], ids[g], anchors, 50, 3):
            parts[r["part"]].append(r)
    found = defaultdict(list)
    for p in parts.values():
        for r in repeated_text.merge_part(p, 50).to_pylist():
            found[r["id"]].append(r["value"])
    for i, t in enumerate(texts):
        gone = {p + k for p in range(len(t) - 49) if first[t[p:p + 50]] < i for k in range(50)}
        assert set(np.flatnonzero(repeated_text.covered(np.array(found[i], np.int64), len(t))).tolist()) == gone


def test_license_notices_are_found_across_line_breaks(spark):
    rng = random.Random(6)
    texts = [prose(rng, 200) + "\n// " + t.replace(" ", "\n// ", 3) + ". " + prose(rng, 100) for t in license_scan.NOTICES.values()]
    texts += ["the licensed software comes without a word", None]
    got = defaultdict(set)
    for r in license_scan.license_notices(docs_of(spark, texts)).collect():
        got[r["doc_id"]].add(r["license"])
    assert all(name in got[i] for i, name in enumerate(license_scan.NOTICES)) and set(got) == set(range(len(license_scan.NOTICES)))


def test_license_versions_are_told_apart(spark):
    rng = random.Random(16)
    notice = "This work is licensed under the GNU {}General Public License, version {}"
    header = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License"
    cases = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3")}
    texts = [f"{prose(rng, 60)} {t.format(*c)} {prose(rng, 60)}" for t in (notice, header) for c in cases.values()]
    texts.append(f"{texts[0]} {texts[1]}")
    got = defaultdict(set)
    for r in license_scan.license_notices(docs_of(spark, texts)).collect():
        got[r["doc_id"]].add(r["license"])
    assert [got[i] for i in range(9)] == [{n} for n in cases] + [{f"{n} header"} for n in cases] + [{"GPL-2.0", "GPL-3.0"}]


def test_license_notices_with_changed_words_are_found_if_enough_is_left(spark):
    rng = random.Random(17)
    long = {n: t for n, t in license_scan.NOTICES.items() if len(re.findall(r"\w+", t)) >= 16}
    texts, expected = [], set()
    for name, t in long.items():
        for _ in range(12):
            words = re.findall(r"\w+", t.lower())
            runs = set(zip(*(words[k:] for k in range(5))))
            words[rng.choice([0, 1, len(words) // 2, -1])] = "changed"
            if len(runs & set(zip(*(words[k:] for k in range(5))))) >= 0.8 * len(runs):
                expected.add((len(texts), name))
            texts.append(f"{prose(rng, rng.randint(0, 90))} {' '.join(words)} {prose(rng, 50)}")
    got = {(r["doc_id"], r["license"]) for r in license_scan.license_notices(docs_of(spark, texts)).collect()}
    assert len(expected) > 50 and expected <= got


def test_shards_have_the_mixture_of_the_whole(spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    shards = defaultdict(list)
    for r in sharding.mixed_shards(rows, 8).collect():
        shards[r["shard"]].append(r)
    assert sorted(map(len, shards.values())) == [125] * 5 + [126] * 3
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    assert all(abs(sum(r["source"] == "hot" for r in s) - 335 / 8) <= 1.5 for s in shards.values())


def test_quality_rules_take_off_lines_that_a_host_repeats(spark):
    rng = random.Random(7)
    menu = "Home About Contact Terms Privacy Help Search " * 8
    texts = [f"{menu}\n{prose(rng, 4)}" for _ in range(30)] + [f"{menu}\n{prose(rng, 80)}" for _ in range(5)] + [prose(rng, 70) + "\nsame end"] * 40
    rows = {r["doc_id"]: r for r in quality_rules.quality_rules(docs_of(spark, texts), max_repeat_percent=100).collect()}
    assert not any(rows[i]["kept"] for i in range(30)) and all(rows[i]["kept"] for i in range(30, 75))
    assert rows[0]["removed_words"] == 56 and rows[40]["removed_words"] == 0  # copies aren't boilerplate


@pytest.mark.parametrize("own_words", [10, 30])
def test_pages_of_almost_pure_boilerplate_are_rejected(spark, own_words):
    rng = random.Random(12)
    shared = [prose(rng, 12) for _ in range(40)]
    pages = ["\n".join([*shared, prose(rng, own_words)]) for _ in range(200)]
    rows = quality_rules.quality_rules(docs_of(spark, pages)).collect()
    assert all(r["removed_words"] == 480 and not r["kept"] for r in rows)


def test_lines_are_counted_by_distinct_documents_of_a_host(spark):
    rng = random.Random(14)
    lines = [prose(rng, rng.randint(1, 9)) for _ in range(60)]
    texts = ["\n".join(rng.choices(lines[:rng.choice([6, 60])], k=rng.randint(1, 25))) for _ in range(300)]
    texts = [(i, t, rng.choice("ab")) for i, t in enumerate([*texts, *texts[:100]])]
    documents = defaultdict(set)
    for _, t, host in texts:
        for line in t.split("\n"):
            documents[host, line].add(t)
    got = {r["doc_id"]: r["removed_words"] for r in quality_rules.quality_rules(
        spark.createDataFrame(texts, "doc_id long, text string, source string"), max_documents=40).collect()}
    assert got == {i: sum(len(x.split()) for x in t.split("\n") if len(documents[host, x]) > 40) for i, t, host in texts}


def test_pipeline_takes_lines_that_a_host_repeats_off_the_texts(spark):
    rng = random.Random(13)
    menu = prose(rng, 20)
    own = [prose(rng, 60) + "\n\n" + prose(rng, 9) for _ in range(30)]
    docs = docs_of(spark, [f"{menu}\n{t}" for t in own] + [f"{menu.upper()}\n{prose(rng, 2)}", f"{prose(rng, 70)}"]).withColumn("n_chars", F.length("text"))
    rows = {r["doc_id"]: r for r in corpus_pipeline.quality(spark, docs, "").collect()}
    assert set(rows) == {*range(30), 31}
    assert all((rows[i]["text"], rows[i]["n_chars"]) == (t, len(t)) for i, t in enumerate(own))


def test_text_statistics_count_like_a_plain_version(spark):
    rng = random.Random(8)
    texts = ["\n".join(rng.choice(["a b a b", "a b", "", " ", "é # x|y", "c d e f"]) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    for r in quality_rules.quality_rules(docs_of(spark, texts)).collect():
        t = texts[r["doc_id"]]
        words, lines = re.findall(WORD, t), [x for x in t.split("\n") if re.search(WORD, x)]
        runs = list(zip(words, words[1:], words[2:]))
        often = {i + k for i, x in enumerate(runs) if Counter(runs)[x] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(often))


def check_packing(rows, texts, capacity):
    tokenizer, pieces, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, t in texts.items():
        data = b"".join(bytes(r["ids"]) for r in sorted(pieces[i], key=lambda r: r["start"]))
        assert np.frombuffer(data, "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids + [2]
    for s in sequences.values():
        ordered = sorted(s, key=lambda r: r["offset"])
        assert [r["offset"] for r in ordered] == [sum(x["length"] for x in ordered[:i]) for i in range(len(ordered))]
        assert sum(r["length"] for r in s) <= capacity
    return sum(r["length"] for r in rows) / capacity / len(sequences)


def test_packing_keeps_every_token_and_pads_little(spark):
    rng = random.Random(9)
    texts = [prose(rng, rng.choice([0, 3, 40, 300, 2000])) + " <|endoftext|>, naïve  Tokyo東京 x" for _ in range(150)]
    rows = packing.pack(docs_of(spark, texts).repartition(4), TOKENIZER, 2, capacity=512).collect()
    assert check_packing(rows, dict(enumerate(texts)), 512) > 0.97


OPERATORS = {
    "near_duplicates": near_duplicates.near_duplicates,
    "benchmark_matches": lambda d: decontamination.benchmark_matches(d, d.select("doc_id", "text"), item_col="doc_id"),
    "toxicity": lambda d: toxicity.toxicity(d, d.select("doc_id", F.lit(1).alias("toxic"))),
    "secrets": secrets.secrets,
    "personal_data": personal_data.personal_data,
    "license_notices": license_scan.license_notices,
    "without_repeats": repeated_text.without_repeats,
    "mixed_shards": lambda d: sharding.mixed_shards(d.drop("text"), 3),
    "quality_rules": quality_rules.quality_rules,
    "pack": lambda d: packing.pack(d, TOKENIZER, 2),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd_docs, no_docs, name):
    assert OPERATORS[name](no_docs).count() == 0
    got = OPERATORS[name](odd_docs).collect()
    if name == "license_notices":
        assert not got
    elif name == "benchmark_matches":
        assert (1, 2) in {(r["doc_id"], r["item_id"]) for r in got} and not {3, 4, 5} & {r["doc_id"] for r in got}
    else:
        assert set(Counter(r["doc_id"] for r in got)) == {1, 2, 3, 4, 5, 6, 7, None}
        assert name == "pack" or len(got) == 10


def test_pipeline_on_odd_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    spark.createDataFrame([(1, "an item of the benchmark that no document has in it")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (no_docs, odd_docs):
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, stage(spark, docs, str(tmp_path))
            if name != "packing":
                assert docs.columns == before.columns
        assert docs.count() >= 0
