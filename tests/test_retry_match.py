"""Same-day retry matching checked against a brute-force search over every pair."""

import datetime as dt
import random

from tarmac.operators.recovery import RETRY_RULES, retry_match

SCHEMA = ("id bigint, booking_id string, booking_date date, created_at timestamp, failed_stage string, "
          "similarity string, be string, bc string, ue string, uc string, uid bigint")


def _brute(failed, success):
    out = {}
    for f in failed:
        best = None
        for rank, (name, lkey, rkey, classes) in enumerate(RETRY_RULES):
            if f[5] not in classes or f[_COL[lkey]] is None:
                continue
            for s in success:
                if s[2] == f[2] and s[_COL[rkey]] == f[_COL[lkey]]:
                    cand = ((s[3], s[0], rank), s[0], name)
                    if best is None or cand[0] < best[0]:
                        best = cand
        out[f[0]] = (best is not None, best[1] if best else None, best[2] if best else None)
    return out


_COL = {"be": 6, "bc": 7, "ue": 8, "uc": 9, "uid": 10}


def test_retry_match_matches_brute_force(spark):
    # Made-up bookings: a travel-desk e-mail shared by many successes, successes at the same
    # minute, null and blank-free keys, every similarity class, and other days that must not match.
    rnd = random.Random(3)
    day = dt.date(2024, 3, 1)
    emails = ["desk@agency", "a@x", "b@y", None]
    phones = ["98000", "98111", None]
    classes = ["Both", "Email", "Contact", "BothDiff", "Blanks", "Guest"]
    failed, success = [], []
    for i in range(120):
        d = day + dt.timedelta(days=rnd.choice([0, 0, 1]))
        ts = dt.datetime.combine(d, dt.time(rnd.randint(0, 23), rnd.choice([0, 30])))
        failed.append((i, f"FB{i}", d, ts, "payment", rnd.choice(classes), rnd.choice(emails), rnd.choice(phones),
                       rnd.choice(emails), rnd.choice(phones), rnd.choice([None, 7, 8])))
    for i in range(1000, 1300):
        d = day + dt.timedelta(days=rnd.choice([0, 0, 1, 2]))
        ts = dt.datetime.combine(d, dt.time(rnd.randint(0, 23), rnd.choice([0, 30])))
        e = "desk@agency" if i % 3 == 0 else rnd.choice(emails)
        success.append((i, f"FB{i}", d, ts, None, "Guest", e, rnd.choice(phones), None, None,
                        rnd.choice([None, 7, 8, 9])))
    f = spark.createDataFrame(failed, SCHEMA)
    s = spark.createDataFrame(success, SCHEMA)
    got = {r.id: (r.recovered, r.recovered_by, r.matched_rule) for r in retry_match(f, s).collect()}
    assert got == _brute(failed, success)
    assert len(got) == len(failed)
