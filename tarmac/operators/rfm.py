"""Recency-frequency-monetary segmentation: customer rows, lifetime value, exact quintile
scores, score ranges, month-end backfill, segment history and sector preferences."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import identity_key, round2, utc_date
from tarmac.functions.frames import cut_lineage, join_on_keys, ordered_position, with_scalar
from tarmac.operators.sales import consolidate_bookings

QUANTILES = 5
#: What customers are scored by.  A later last purchase is a higher recency.
MEASURES = {"recency": lambda: F.unix_date("last_purchase").cast("double"), "frequent": lambda: F.col("frequency").cast("double"),
            "money": lambda: F.col("revenue").cast("double")}
#: 2^10 neighbours in order are counted together.
CELL_BITS = 10


def customer_rows(tickets: DataFrame, bookings: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Distinct tickets (created up to the end of ``as_of``) joined to consolidated bookings,
    with the booking identity; rows without identity are dropped."""
    t = tickets.dropDuplicates(["id"])
    if as_of is not None:
        t = t.filter(F.col("created_at") < F.lit(as_of + dt.timedelta(days=1)).cast("timestamp"))
    b = consolidate_bookings(bookings).select(
        F.col("id").alias("_bid"), identity_key().alias("identifier"),
        utc_date("created_at").alias("booking_date"))
    j = t.select("id", "flight_booking_id", "currency", "sector", "netfare", "pax_no", "created_at").join(
        b, F.col("flight_booking_id") == F.col("_bid"), "inner").drop("_bid")
    return j.filter(F.col("identifier").isNotNull())


def with_recency(customers: DataFrame) -> DataFrame:
    """Adds the days from the latest purchase of the currency to the customer's.

    ``customers`` are read twice.  The latest purchases are broadcast: a few rows for each currency
    code, however many customers there are."""
    mx = customers.groupBy("currency").agg(F.max("last_purchase").alias("_mx"))
    return customers.join(F.broadcast(mx), "currency", "inner").withColumn("recency_days", F.datediff("last_purchase", "_mx")).drop("_mx")


def customer_ltv(rows: DataFrame) -> DataFrame:
    """Per identifier x currency: distinct bookings, revenue, passengers
    (sum over bookings of the largest pax number), first and last purchase, and recency in
    days against the latest purchase of the currency (<= 0).

    Two partial aggregations (booking grain, then customer grain), staged, so the tickets are read
    once.
    """
    per_booking = rows.groupBy("identifier", "currency", "flight_booking_id").agg(
        F.sum("netfare").alias("_rev"), F.max("pax_no").alias("_pax"), F.min("booking_date").alias("_bdate"))
    return with_recency(cut_lineage(per_booking.groupBy("identifier", "currency").agg(
        F.count(F.lit(1)).alias("frequency"), round2(F.sum("_rev")).alias("revenue"),
        F.sum("_pax").cast("bigint").alias("pax"),
        F.min("_bdate").alias("first_purchase"), F.max("_bdate").alias("last_purchase"))))


def quintile_edges(customers: DataFrame, at_dates=None, q: int = QUANTILES) -> DataFrame:
    """What parts the scores 1..``q`` of each of ``MEASURES``, per currency (and ``as_of``).

    ``at_dates`` copies rows to the dates at which they hold; each date is a group of its own.  A
    measure's column has the number of customers ``n``; the exact linearly interpolated percentiles
    k/q as ``edges`` (k = 1..q-1) and whether any of them, lowest and highest included, ``repeat``;
    and the ``last`` customers (value, identifier) of q bins of equal width.

    Rows are sorted once, before they are copied.  Neighbours in that order are counted in cells,
    so places are looked up only in the few cells that hold an edge, and no group is gathered."""
    part = ["measure", "currency"] + (["as_of"] if at_dates else [])
    spread = at_dates or (lambda df: df)
    measures = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value().alias("value")) for name, value in MEASURES.items()]))
    rows = customers.select("identifier", "currency", *[c for c in ("since", "until") if at_dates], measures.alias("m")).select("*", "m.*").drop("m")
    order = ["measure", "currency", "value", "identifier"]
    parts = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()  # rises with the order, as the partitions are ranges of it
    rows = spread(cut_lineage(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", place)))
    rows = rows.withColumn("cell", F.shiftright("place", CELL_BITS))

    group = Window.partitionBy(*part)
    cells = rows.groupBy(*part, "cell").agg(F.count(F.lit(1)).alias("size")).withColumn("n", F.sum("size").over(group)).withColumn(
        "before", F.sum("size").over(group.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    at = [F.expr(f"(n - 1) * {k} div {q}") for k in range(q + 1)]
    wanted = reduce(or_, [(p + i >= F.col("before")) & (p + i < F.col("before") + F.col("size")) for p in at for i in (0, 1)])
    near = join_on_keys(rows, F.broadcast(cells.filter(wanted).drop("size")), [*part, "cell"])  # up to 2 (q + 1) cells a group
    position = F.col("before") + F.row_number().over(Window.partitionBy(*part, "cell").orderBy("place")) - 1
    customer = lambda p: F.max(F.when(F.col("position") == p, F.struct("value", "identifier")))
    found = near.withColumn("position", position).groupBy(*part, "n").agg(
        *[customer(p).alias(f"low{k}") for k, p in enumerate(at)], *[customer(p + 1).alias(f"high{k}") for k, p in enumerate(at)])

    def edge(k):
        low, high, share = F.col(f"low{k}.value"), F.col(f"high{k}.value"), F.pmod((F.col("n") - 1) * k, F.lit(q)) / float(q)
        return F.when((share == 0) | high.isNull(), low).otherwise(low + (high - low) * share)
    found = found.withColumns({f"edge{k}": edge(k) for k in range(q + 1)})
    repeat = reduce(or_, [F.col(f"edge{k}") == F.col(f"edge{k + 1}") for k in range(q)])
    inner = lambda name: F.array(*[f"{name}{k}" for k in range(1, q)])
    found = found.withColumn("limits", F.struct("n", inner("edge").alias("edges"), repeat.alias("repeat"), inner("low").alias("last")))
    return found.groupBy(*part[1:]).agg(*[F.max(F.when(F.col("measure") == name, F.col("limits"))).alias(name) for name in MEASURES])


def quintile_score(measure: str, q: int = QUANTILES) -> F.Column:
    """Equal-frequency score 1..q of a row that has the ``quintile_edges`` of its group.

    A value in (edge[k-1], edge[k]] scores k, the lowest value scores 1.  When edges repeat, the
    customers in order of value and identifier are cut into q bins of equal width (a single
    customer is in the middle one)."""
    value, limits = MEASURES[measure](), F.col(measure)
    above = lambda x, name: reduce(add, [F.when(x > limits[name][k], 1).otherwise(0) for k in range(q - 1)], F.lit(1))
    by_place = F.when(limits["n"] == 1, (q + 1) // 2).otherwise(above(F.struct(value.alias("value"), "identifier"), "last"))
    return F.when(limits["repeat"], by_place).otherwise(above(value, "edges")).cast("int")


def rfm_scores(ltv: DataFrame, at_dates=None) -> DataFrame:
    """r, f and m scores within currency plus the m-f-r text.

    With ``at_dates`` (see ``quintile_edges``) there is a row for each customer and date, scored
    among those of the date.  A customer's rows come from one task, so steps by customer need no
    exchange of the copies.  ``ltv`` is read several times."""
    part = ["currency"] + (["as_of"] if at_dates else [])
    limits, rows = quintile_edges(ltv, at_dates), ltv
    if at_dates:
        parts = int(ltv.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        latest = at_dates(ltv.groupBy("currency", "since", "until").agg(F.max("last_purchase").alias("last_purchase")))
        latest = latest.groupBy(*part).agg(F.max("last_purchase").alias("latest"))
        rows = at_dates(ltv.repartition(parts, "identifier", "currency")).join(F.broadcast(latest), part).withColumn(
            "recency_days", F.datediff("last_purchase", "latest")).drop("latest")
    scored = join_on_keys(rows, F.broadcast(limits), part)  # a row for each currency, or its dates
    scored = scored.withColumns({f"{name[0]}_score": quintile_score(name) for name in MEASURES}).drop(*MEASURES)
    return scored.withColumn("rfm_score", F.concat(*[F.col(f"{m}_score").cast("string") for m in "mfr"]))


def quintile_ranges(scored: DataFrame, q: int = QUANTILES) -> DataFrame:
    """Min / max frequency, |recency| and revenue per currency and score level."""
    def one(score, value, lo, hi, cast=None):
        val = F.col(value) if cast is None else F.abs(F.col(value)).cast(cast)
        return scored.groupBy("currency", F.col(score).alias("level")).agg(F.min(val).alias(lo), F.max(val).alias(hi))
    f = one("f_score", "frequency", "f_min", "f_max")
    r = one("r_score", "recency_days", "r_min", "r_max", "int")
    m = one("m_score", "revenue", "m_min", "m_max")
    return f.join(r, ["currency", "level"], "full_outer").join(m, ["currency", "level"], "full_outer")


def month_end(d: dt.date) -> dt.date:
    """Last day of the month of ``d``."""
    nxt = (d.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def backfill_ltv(rows: DataFrame, first_month_end: dt.date, last_month_end: dt.date) -> DataFrame:
    """Lifetime value as of the month ends ``since`` to ``until``, by running totals, staged.

    Tickets are reduced to what each booking adds in a month, and those to a customer's changes per
    month.  The totals up to a change hold for the month ends before the next one; ``at_month_ends``
    copies them."""
    r = rows.filter(F.col("created_at") < F.lit(last_month_end + dt.timedelta(days=1)).cast("timestamp"))
    month = F.greatest(F.last_day(utc_date("created_at")), F.lit(first_month_end))
    part = r.groupBy("identifier", "currency", "flight_booking_id", month.alias("month")).agg(
        F.sum("netfare").alias("netfare"), F.max("pax_no").alias("pax"), F.min("booking_date").alias("booking_date"))
    earlier = Window.partitionBy("identifier", "currency", "flight_booking_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    most = F.coalesce(F.max("pax").over(earlier), F.lit(0))
    part = part.select("*", F.greatest(F.col("pax") - most, F.lit(0)).alias("more_pax"), (F.count(F.lit(1)).over(earlier) == 0).cast("long").alias("is_new"))
    changes = part.groupBy("identifier", "currency", "month").agg(
        F.sum("is_new").alias("bookings"), F.sum("netfare").alias("netfare"), F.sum("more_pax").alias("pax"),
        F.min("booking_date").alias("first"), F.max("booking_date").alias("last"))
    by_month = Window.partitionBy("identifier", "currency").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last_month_end))
    return cut_lineage(changes.select(
        "identifier", "currency", F.col("month").alias("since"), F.last_day(until).alias("until"), F.sum("bookings").over(so_far).alias("frequency"),
        round2(F.sum("netfare").over(so_far)).alias("revenue"), F.sum("pax").over(so_far).cast("bigint").alias("pax"),
        F.min("first").over(so_far).alias("first_purchase"), F.max("last").over(so_far).alias("last_purchase")))


def at_month_ends(periods: DataFrame) -> DataFrame:
    """A row for each month end ``as_of`` from ``since`` to ``until``."""
    firsts = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    return periods.withColumn("as_of", F.explode(F.transform(firsts, lambda d: F.last_day(d)))).drop("since", "until")


# Segment rules on (r, f, m) scores, first match wins.
SEGMENTS = (
    ("Champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("Loyal Customers", "f_score >= 4"),
    ("Potential Loyalists", "r_score >= 4 AND f_score BETWEEN 2 AND 3"),
    ("New Customers", "r_score >= 4 AND f_score = 1"),
    ("At Risk", "r_score <= 2 AND f_score >= 3"),
    ("Hibernating", "r_score <= 2 AND f_score <= 2"),
)


def segment_category(rules=SEGMENTS, default: str = "Need Attention") -> F.Column:
    c = F.lit(default)
    for name, cond in reversed(rules):
        c = F.when(F.expr(cond), name).otherwise(c)
    return c


def segment_ranges(scored: DataFrame) -> DataFrame:
    """Per currency and segment category: customers, and the smallest and largest lifetime
    revenue, frequency and |recency| days.  One aggregation with map-side partials; the
    groups are currency x category, a handful of rows."""
    s = scored.withColumn("category", segment_category())
    rec = F.abs(F.col("recency_days")).cast("int")
    return s.groupBy("currency", "category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("revenue").alias("revenue_min"), F.max("revenue").alias("revenue_max"),
        F.min("frequency").alias("frequency_min"), F.max("frequency").alias("frequency_max"),
        F.min(rec).alias("recency_min"), F.max(rec).alias("recency_max"))


def segment_history(snapshots: DataFrame, latest: dt.date | None = None) -> DataFrame:
    """Monthly snapshot history: category, whether it changed since the customer's previous
    snapshot, whether that change happened at the latest snapshot date, and the revenue,
    bookings and passengers added during the month.  Windows run per customer x currency
    over at most one row per month.

    ``latest`` is the last snapshot date when the caller knows it (a backfill knows its last
    month end); otherwise it is a one-row aggregate joined to every row."""
    w = Window.partitionBy("identifier", "currency").orderBy("as_of")
    if latest is None:
        snapshots = snapshots.crossJoin(F.broadcast(snapshots.agg(F.max("as_of").alias("_last"))))
    else:
        snapshots = snapshots.withColumn("_last", F.lit(latest))
    s = snapshots.withColumn("category", segment_category())
    s = (s.withColumn("_prev_cat", F.lag("category").over(w))
         .withColumn("_prev_rev", F.lag("revenue").over(w))
         .withColumn("_prev_freq", F.lag("frequency").over(w))
         .withColumn("_prev_pax", F.lag("pax").over(w)))
    changed = F.col("_prev_cat").isNotNull() & (F.col("_prev_cat") != F.col("category"))
    return (s.withColumn("changed", changed)
            .withColumn("changed_this_month", changed & (F.col("as_of") == F.col("_last")))
            .withColumn("revenue_month", round2(F.col("revenue") - F.coalesce("_prev_rev", F.lit(0.0))))
            .withColumn("bookings_month", F.col("frequency") - F.coalesce("_prev_freq", F.lit(0)))
            .withColumn("pax_month", F.col("pax") - F.coalesce("_prev_pax", F.lit(0)))
            .drop("_prev_cat", "_prev_rev", "_prev_freq", "_prev_pax", "_last"))


def snapshot_changes(stored: DataFrame) -> DataFrame:
    """Marks stored snapshots whose score differs from the customer's one before (``changed``), those
    of them from the latest date of the whole table, and each customer's latest row."""
    w = Window.partitionBy("identifier", "currency").orderBy("as_of")
    s = with_scalar(stored, stored, F.max("as_of"), "_latest")
    changed = F.coalesce(F.lag("rfm_score").over(w) != F.col("rfm_score"), F.lit(False))
    return (s.withColumn("changed", changed).withColumn("changed_this_month", F.col("changed") & (F.col("as_of") == F.col("_latest")))
            .withColumn("is_current", F.lead("as_of").over(w).isNull()).drop("_latest"))


def sector_preference(rows: DataFrame) -> DataFrame:
    """Per customer x currency x direction-free sector pair: purchases, latest purchase,
    rank by recency, number of pairs and Single / Multi."""
    a = F.substring_index("sector", "-", 1)
    b = F.substring_index("sector", "-", -1)
    pair = F.concat_ws("-", F.least(a, b), F.greatest(a, b))
    g = rows.groupBy("identifier", "currency", pair.alias("sector_pair")).agg(
        F.countDistinct("flight_booking_id").alias("purchases"), F.max("booking_date").alias("last_purchase"))
    w = Window.partitionBy("identifier", "currency")
    g = (g.withColumn("recent_rank", F.rank().over(w.orderBy(F.col("last_purchase").desc())))
         .withColumn("sectors", F.count(F.lit(1)).over(w)))
    return g.withColumn("sector_kind", F.when(F.col("sectors") == 1, "Single").otherwise("Multi"))


def overall_score(scored: DataFrame, q: int = QUANTILES) -> DataFrame:
    """Adds ``overall_score``: the customers of a currency in order of ``rfm_score``, then identifier,
    cut into ``q`` bins of equal width (a single customer is in the middle one)."""
    s = ordered_position(scored, ["currency"], ["rfm_score", "identifier"], with_size=True)
    place = F.greatest(F.lit(1), F.expr(f"({q} * _pos + _n - 2) div nullif(_n - 1, 0)"))
    return s.withColumn("overall_score", F.when(F.col("_n") == 1, (q + 1) // 2).otherwise(place).cast("int")).drop("_pos", "_n")


def segment_sectors(preference: DataFrame, scored: DataFrame) -> DataFrame:
    """Sector preferences with the customer's scores and segment, and the rank by purchases over
    all currencies of the identifier."""
    s = scored.select("identifier", "currency", "rfm_score", segment_category().alias("segment"))
    w = Window.partitionBy("identifier").orderBy(F.col("purchases").desc())
    kind = F.when(F.contains("identifier", F.lit("@")), "Email").otherwise("Contact")
    return join_on_keys(preference, s, ["identifier", "currency"]).withColumn("frequent_rank", F.rank().over(w)).withColumn("identifier_kind", kind)


def transaction_history(rows: DataFrame) -> DataFrame:
    """One row per booking, sector and currency: who bought it, when, for how much and how many."""
    return rows.groupBy("flight_booking_id", "sector", "currency").agg(
        F.min("identifier").alias("identifier"), F.min("booking_date").alias("booked_on"),
        round2(F.sum("netfare")).alias("revenue"), F.max("pax_no").cast("int").alias("passengers"))
