"""Abandoned booking recovery: where each booking stopped in booking -> detail -> payment
-> ticket, the daily failure roll-up, and whether the same person succeeded the same day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import device, lower_trim, utc_date
from tarmac.functions.frames import cut_lineage


def stage_dropout(bookings: DataFrame, details: DataFrame, payments: DataFrame, tickets: DataFrame,
                  success_status: str = "success") -> DataFrame:
    """``failed_stage`` per booking: 'detail', 'payment', 'ticket', or null when completed.

    Each successor stage is reduced to its distinct booking ids (partial aggregation) and
    left-joined on the booking id; the joins share one partitioning of the bookings.
    """
    d = details.select(F.col("flight_booking_id").alias("_id")).distinct().withColumn("_has_detail", F.lit(True))
    p = (payments.filter(F.lower("payment_status") == success_status)
         .select(F.col("flight_booking_id").alias("_id")).distinct().withColumn("_has_payment", F.lit(True)))
    t = tickets.select(F.col("flight_booking_id").alias("_id")).distinct().withColumn("_has_ticket", F.lit(True))
    b = bookings.withColumn("_id", F.col("id"))
    b = b.join(d, "_id", "left").join(p, "_id", "left").join(t, "_id", "left")
    stage = (F.when(F.col("_has_detail").isNull(), "detail")
             .when(F.col("_has_payment").isNull(), "payment")
             .when(F.col("_has_ticket").isNull(), "ticket"))
    return (b.withColumn("failed_stage", stage).withColumn("booking_date", utc_date("created_at"))
            .drop("_id", "_has_detail", "_has_payment", "_has_ticket"))


def first_detail(details: DataFrame) -> DataFrame:
    """Class (upper) and sector of each booking's first detail row (smallest id)."""
    return details.groupBy("flight_booking_id").agg(
        F.min_by(F.struct(F.upper("class_id").alias("class_id"), F.col("sector_pair")), F.col("id")).alias("_d")
    ).select("flight_booking_id", "_d.class_id", "_d.sector_pair")


def failure_rollup(staged: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct failed bookings and users by date, stage, device, country, class, sector."""
    f = staged.filter(F.col("failed_stage").isNotNull())
    fd = first_detail(details)
    j = f.join(fd, f.id == fd.flight_booking_id, "left")
    cls = F.when(F.col("failed_stage") == "detail", F.lit(None)).otherwise(F.col("class_id"))
    sec = F.when(F.col("failed_stage") == "detail", F.lit(None)).otherwise(F.col("sector_pair"))
    return j.groupBy("booking_date", "failed_stage", device("type").alias("device"), "country",
                     cls.alias("class_id"), sec.alias("sector_pair")).agg(
        F.countDistinct("booking_id").alias("failed_bookings"),
        F.countDistinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("failed_users"))


def ticket_identity(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """One ticketed record per booking with the booking's identity attached."""
    t = tickets.groupBy("flight_booking_id").agg(F.min("id").alias("ticket_id"),
                                                 F.to_date(F.min("created_at")).alias("ticket_date"))
    b = bookings.select(F.col("id").alias("_bid"), lower_trim("email").alias("email"),
                        F.trim("contact").alias("contact"), "user_id")
    return t.join(b, t.flight_booking_id == b._bid, "inner").drop("_bid")


# Which equality rules may link a failed booking to a same-day success, per similarity
# class: (rule name, left key column, right key column, classes using it).
RETRY_RULES = (
    ("email", "be", "be", ("Both", "Email", "Contact", "BothDiff", "Guest")),
    ("contact", "bc", "bc", ("Both", "Email", "Contact", "Guest")),
    ("account_contact", "uc", "bc", ("Email", "BothDiff")),
    ("account_email", "ue", "be", ("Contact", "BothDiff", "Blanks")),
    ("user_id", "uid", "uid", ("Blanks",)),
)


def with_identity(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Booking identity keys (lower-trimmed e-mail, trimmed contact, user id) and, for
    registered bookings, the account's keys and the similarity class; guests are 'Guest'."""
    u = users.select(F.col("id").alias("_uid"), lower_trim("email").alias("ue"), F.trim("contact").alias("uc"))
    b = (staged.withColumn("be", F.nullif(lower_trim("email"), F.lit("")))
         .withColumn("bc", F.nullif(F.trim("contact"), F.lit("")))
         .withColumn("uid", F.when(F.col("user_id") != 0, F.col("user_id"))))
    b = b.join(u, F.col("uid") == F.col("_uid"), "left")
    be, bc = F.coalesce("be", F.lit("")), F.coalesce("bc", F.lit(""))
    ue, uc = F.coalesce(F.col("ue"), F.lit("")), F.coalesce(F.col("uc"), F.lit(""))
    cls = (F.when(F.col("_uid").isNull(), "Guest")
           .when((be == "") & (bc == ""), "Blanks").when((be == ue) & (bc == uc), "Both")
           .when(be == ue, "Email").when(bc == uc, "Contact").otherwise("BothDiff"))
    return b.withColumn("similarity", cls).drop("_uid")


def retry_match(failed: DataFrame, success: DataFrame, rules=RETRY_RULES) -> DataFrame:
    """For each failed booking, whether a successful booking of the same person (by the
    class's rules) exists on the same day, and the earliest such booking.

    All rules run as one equi join on (day, key kind, key): a failed booking emits one
    entry per rule that applies to its class, a success one entry per key it has.  The
    success side is reduced to one row per (day, kind, key) before the join, so a key
    shared by thousands of bookings (a travel desk) yields one match per failed booking,
    not every pair, and each side is read once whatever the number of rules.  The earliest
    success wins; when one success matches by several rules, the rule listed first names it.
    """
    kinds = sorted({rkey for _, _, rkey, _ in rules})
    s_keys = F.array(*[F.when(F.col(k).isNotNull(), F.struct(F.lit(k).alias("kind"),
                                                             F.col(k).cast("string").alias("key"))) for k in kinds])
    s = (success.select("booking_date", "id", "created_at", F.explode(F.filter(s_keys, lambda e: e.isNotNull())).alias("_e"))
         .groupBy("booking_date", F.col("_e.kind").alias("_kind"), F.col("_e.key").alias("_k"))
         .agg(F.min(F.struct(F.col("created_at").alias("t"), F.col("id").alias("i"))).alias("_first"))
         .select("booking_date", "_kind", "_k", F.col("_first.i").alias("_sid"), F.col("_first.t").alias("_sat")))
    f_keys = F.array(*[F.when(F.col("similarity").isin(*classes) & F.col(lkey).isNotNull(),
                              F.struct(F.lit(name).alias("rule"), F.lit(rank).alias("rank"), F.lit(rkey).alias("kind"),
                                       F.col(lkey).cast("string").alias("key")))
                       for rank, (name, lkey, rkey, classes) in enumerate(rules)])
    f = failed.select("id", "booking_date", F.explode(F.filter(f_keys, lambda e: e.isNotNull())).alias("_e")).select(
        "id", "booking_date", F.col("_e.rule").alias("_rule"), F.col("_e.rank").alias("_rank"),
        F.col("_e.kind").alias("_kind"), F.col("_e.key").alias("_k"))
    m = (f.join(s, ["booking_date", "_kind", "_k"], "inner")
         .groupBy("id").agg(F.min_by(F.struct("_sid", "_rule"), F.struct("_sat", "_sid", "_rank")).alias("_m")))
    j = failed.join(m, "id", "left")
    return (j.withColumn("recovered", F.col("_m").isNotNull())
            .withColumn("recovered_by", F.col("_m._sid")).withColumn("matched_rule", F.col("_m._rule")).drop("_m"))


def recovery_summary(matched: DataFrame) -> DataFrame:
    """Per day, failed stage and similarity class: failed and recovered bookings, the
    recovery rate, distinct registered users and the matching rules seen."""
    g = matched.groupBy("booking_date", "failed_stage", "similarity").agg(
        F.countDistinct("booking_id").alias("failed_bookings"),
        F.countDistinct(F.when(F.col("recovered"), F.col("booking_id"))).alias("recovered_bookings"),
        F.countDistinct("uid").alias("registered_users"),
        F.array_join(F.sort_array(F.collect_set("matched_rule")), ", ").alias("matched_rules"))
    return g.withColumn("recovery_rate", F.round(F.col("recovered_bookings") / F.col("failed_bookings"), 4))


def with_account(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Bookings with the account of their person: by user id, else the smallest id with the same
    e-mail, else with the same contact.  A missing key gets a text of its own that matches nothing,
    so guests are spread over all tasks."""
    clean = lambda c: F.nullif(c, F.lit(""))
    b = bookings.withColumn("email", clean(lower_trim("email"))).withColumn("contact", clean(F.trim("contact")))
    u = users.select(F.col("id").alias("id"), clean(lower_trim("email")).alias("email"), clean(F.trim("contact")).alias("contact"))
    keys = {"id": F.when(F.col("user_id") != 0, F.col("user_id").cast("string")), "email": F.col("email"), "contact": F.col("contact")}
    for c, key in keys.items():
        accounts = u.filter(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias(f"_key_{c}")).agg(
            F.min(F.struct("id", "email", "contact")).alias(f"_by_{c}"))
        b = b.join(accounts, F.coalesce(key, F.concat(F.lit("\n"), F.col("id").cast("string"))) == F.col(f"_key_{c}"), "left")
    account = F.coalesce("_by_id", "_by_email", "_by_contact")
    known = F.coalesce(F.col("user_id") != 0, F.lit(False)) | F.col("email").isNotNull() | F.col("contact").isNotNull()
    return (b.withColumn("traceable", known).withColumn("account_id", account["id"]).withColumn("account_email", account["email"])
            .withColumn("account_contact", account["contact"]).drop(*[f"_{k}_{c}" for k in ("key", "by") for c in keys]))


#: Stages in the order of a booking; a completed one comes last.
STAGE_ORDER = ("detail", "payment", "ticket")


def same_day_retries(failed: DataFrame, attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who tried again on the day of a failed booking and got further, and who did not.

    ``failed`` comes from ``with_account``; ``attempts`` are all bookings (id, booking_date,
    failed_stage, created_at, device, email, contact, user_id, sectors, ticketed).  Returns a row per
    day, stage and person with both sides' bookings, and the failed bookings without a retry.

    Both sides meet on day and key.  What a key reached on a day is known before the join, and
    each person joins once per key, not once per failed booking, so a travel desk's bookings are
    never paired with each other."""
    place = lambda c: F.coalesce(F.array_position(F.array(*map(F.lit, STAGE_ORDER)), F.col(c)).try_cast("int"), F.lit(len(STAGE_ORDER) + 1))
    entry = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("key"))
    entries = lambda *pairs: F.explode(F.array_distinct(F.filter(F.array(*[entry(k, v) for k, v in pairs]), lambda e: e["key"].isNotNull())))
    meet = ["booking_date", "kind", "key"]

    user = F.when(F.col("user_id") != 0, F.col("user_id"))
    nameless = F.col("email").isNull() & F.col("contact").isNull()
    tried = attempts.withColumn("reached", place("failed_stage")).filter("reached > 1").select(
        "*", entries(("email", F.col("email")), ("contact", F.col("contact")), ("user", user)).alias("_e")).select("*", "_e.*")
    person = F.coalesce("account_email", "email", "contact", "account_contact", F.col("user_id").cast("string"))
    lost = failed.withColumn("stage", place("failed_stage")).withColumn("person", person).select("*", entries(
        ("email", F.col("email")), ("email", F.col("account_email")), ("contact", F.col("account_contact")),
        ("contact", F.when(F.col("email") == F.col("account_email"), F.col("contact"))),
        ("user", F.when(nameless, user))).alias("_e")).select("*", "_e.*")

    furthest = tried.groupBy(*meet).agg(F.max("reached").alias("furthest"))
    hits = cut_lineage(lost.join(furthest, meet).filter("furthest > stage").select(
        *meet, "failed_stage", "stage", "person", "id", "created_at", "device", "email"))
    sorted_set = lambda c: F.sort_array(F.collect_set(c))
    group = ["booking_date", "failed_stage", "person"]
    before = hits.groupBy(*group).agg(
        sorted_set("id").alias("failed_bookings"), sorted_set("created_at").alias("failed_at"),
        sorted_set("device").alias("failed_devices"), F.collect_set("email").alias("_people"))
    after = (hits.select(*meet, "failed_stage", "stage", "person").distinct()
             .join(tried.drop("failed_stage"), meet).filter("reached > stage").groupBy(*group).agg(
                 sorted_set("id").alias("passed_bookings"), sorted_set("created_at").alias("passed_at"),
                 sorted_set("device").alias("passed_devices"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("sectors")))).alias("passed_sectors"),
                 F.collect_set("email").alias("_others"), F.max("ticketed").alias("ticketed")))
    people = before.join(after, group).withColumn("people", F.array_sort(F.array_union("_people", "_others"))).drop("_people", "_others")
    return people, failed.join(hits.select("id"), "id", "left_anti")
