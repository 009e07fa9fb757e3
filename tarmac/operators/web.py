"""Web analytics operators over daily report rows (all metrics delivered as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import (engagement_text, normalised_path, round2, route_parts, safe_ratio,
                                      source_part)
from tarmac.functions.frames import with_scalar

REPORT_DIMS = ("report_date", "property", "event_name", "page_path", "source_medium", "device_category", "country")
COUNT_METRICS = ("total_users", "new_users", "active_users", "sessions", "event_count", "engagement_duration")
# Booking journey pages, left out of content-page reports.
JOURNEY_PAGES = ("/book/", "/payment/", "/search/")
# Key conversion events compared across traffic sources.
KEY_EVENTS = ("view_item_list", "add_to_cart", "view_item", "purchase")
# Countries reported by name in channel reports; the rest are 'Other'.
KEPT_COUNTRIES = ("Nepal", "India")


def _num(c, t):
    v = F.trim(F.col(c))
    return F.when(F.lower(v).isin("nan", "none", "null", ""), None).otherwise(v.try_cast(t))


def typed_report(rows: DataFrame) -> DataFrame:
    """Typed report table, one row per dimension key: duplicates removed, the date parsed,
    counts as bigint, revenue as double ('nan' or unparsable -> null), and rows sharing a
    key summed per metric (an all-null metric stays null)."""
    d = rows.dropDuplicates()
    typed = d.select(
        F.try_to_date(F.col("report_date"), "yyyyMMdd").alias("report_date"),
        *[F.col(c) for c in REPORT_DIMS[1:]],
        *[_num(c, "bigint").alias(c) for c in COUNT_METRICS],
        _num("purchase_revenue", "double").alias("purchase_revenue"))
    typed = typed.withColumn("purchase_revenue", F.when(F.isnan("purchase_revenue"), None)
                             .otherwise(F.col("purchase_revenue")))
    return typed.groupBy(*REPORT_DIMS).agg(*[F.sum(c).alias(c) for c in (*COUNT_METRICS, "purchase_revenue")])


def engagement_by_property(typed: DataFrame) -> DataFrame:
    g = typed.groupBy("report_date", "property").agg(F.sum("sessions").alias("sessions"),
                                                     F.sum("engagement_duration").alias("duration"))
    avg = F.round(F.try_divide(F.col("duration"), F.nullif(F.col("sessions"), F.lit(0)))).cast("bigint")
    return g.withColumn("avg_seconds", avg).withColumn("engagement_text", engagement_text("avg_seconds"))


def stage_sum(event: str, metric: str = "active_users") -> F.Column:
    return F.sum(F.when(F.col("event_name") == event, F.col(metric)))


FUNNEL_STAGES = (("host", "session_start"), ("search", "view_search_results"), ("contact", "begin_checkout"),
                 ("payment", "add_payment_info"), ("purchase", "purchase"))


def booking_funnel(typed: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Daily stage totals from site sessions to purchase and stage-to-stage ratios."""
    g = typed.groupBy("report_date").agg(*[F.coalesce(stage_sum(ev), F.lit(0)).alias(name) for name, ev in stages])
    names = [n for n, _ in stages]
    for a, b in zip(names, names[1:]):
        g = g.withColumn(f"{a}_to_{b}", safe_ratio(b, a, 2))
    return g.withColumn("conversion", safe_ratio(names[-1], names[0], 2))


def with_route(typed: DataFrame) -> DataFrame:
    """Rows whose page path is a searched route, with origin and destination."""
    p = typed.withColumn("_path", normalised_path("page_path"))
    o, d = route_parts("_path")
    return p.withColumn("origin", o).withColumn("destination", d).filter(
        F.col("origin").isNotNull() & F.col("destination").isNotNull()).drop("_path")


def route_search_demand(typed: DataFrame) -> DataFrame:
    g = with_route(typed).groupBy("report_date", "origin", "destination").agg(
        F.sum("event_count").alias("events"), F.sum("active_users").alias("active_users"),
        (F.sum("total_users") - F.sum("new_users")).alias("returning_users"))
    return g.withColumn("events_per_user", safe_ratio("events", "active_users", 2))


JOURNEY_STAGES = (("search", "view_search_results"), ("contact", "begin_checkout"), ("payment", "add_payment_info"),
                  ("purchase", "purchase"))


def route_journey(typed: DataFrame, stages=JOURNEY_STAGES) -> DataFrame:
    r = with_route(typed)
    g = r.groupBy("report_date", "origin", "destination").agg(
        F.count(F.when(F.col("event_name") == stages[0][1], 1)).alias("_searches"),
        *[F.coalesce(stage_sum(ev), F.lit(0)).alias(name) for name, ev in stages])
    g = g.filter(F.col("_searches") > 0).drop("_searches")
    return g.withColumn(f"{stages[0][0]}_to_{stages[-1][0]}", safe_ratio(stages[-1][0], stages[0][0], 2))


def content_pages(typed: DataFrame, event: str, excluded=JOURNEY_PAGES) -> DataFrame:
    p = typed.filter(F.col("event_name") == event).withColumn("path", normalised_path("page_path"))
    cond = F.lit(False)
    for frag in excluded:
        cond = cond | F.col("path").contains(frag)
    return p.filter(~cond)


def channel_source(source_medium="source_medium") -> F.Column:
    s = source_part(source_medium)
    return F.when(s.contains("facebook"), "facebook").otherwise(s)


def top_pages(typed: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` content pages by views per month with the source bringing most views.

    Views per page are summed from views per page and source, so one aggregation chain
    gives both.  The rank filter lets Spark cut each map task to its own top ``k`` per
    month before the month exchange (a partial window group limit), so a busy month never
    sends all its pages to one task.
    """
    p = content_pages(typed, "page_view").withColumn("month", F.trunc("report_date", "month"))
    src = p.groupBy("month", "path", channel_source().alias("source")).agg(F.sum("event_count").alias("_v"))
    per_page = src.groupBy("month", "path").agg(
        F.sum("_v").alias("views"),
        F.min_by("source", F.struct((-F.col("_v")).alias("nv"), F.col("source"))).alias("top_source"))
    ranked = per_page.withColumn("rank", F.row_number().over(
        Window.partitionBy("month").orderBy(F.col("views").desc(), F.col("path").asc())))
    return ranked.filter(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "path", "views", "top_source")


def channel_values(typed: DataFrame, event: str = "purchase", countries=KEPT_COUNTRIES) -> DataFrame:
    """Purchases and revenue per day by channel kind and value (one value table).  Each row
    emits its three channel tags through a generator; no per-kind rescans or unions."""
    p = typed.filter(F.col("event_name") == event)
    country = F.when(F.col("country").isin(*countries), F.col("country")).otherwise("Other")
    tags = F.explode(F.array(
        F.struct(F.lit("source_medium").alias("kind"), F.col("source_medium").alias("value")),
        F.struct(F.lit("device").alias("kind"), F.col("device_category").alias("value")),
        F.struct(F.lit("country").alias("kind"), country.alias("value"))))
    x = p.select("report_date", "event_count", "purchase_revenue", tags.alias("t")).select(
        "report_date", "t.kind", "t.value", "event_count", "purchase_revenue")
    return x.groupBy("report_date", "kind", "value").agg(F.sum("event_count").alias("purchases"),
                                                         round2(F.sum("purchase_revenue")).alias("revenue"))


def channel_key(kind="kind", value="value") -> F.Column:
    """Surrogate channel key, stable across runs (64-bit hash of kind and value, null-safe)."""
    return F.xxhash64(F.col(kind), F.coalesce(F.col(value), F.lit("∅")))


def channel_dimension(values: DataFrame) -> DataFrame:
    return values.select("kind", "value").distinct().withColumn("channel_key", channel_key())


def first_time_visitors(typed: DataFrame) -> DataFrame:
    p = content_pages(typed, "first_visit")
    return p.groupBy("report_date", "path").agg(
        F.sum("new_users").alias("new_users"), (F.sum("total_users") - F.sum("new_users")).alias("returning_users"),
        F.sum("sessions").alias("sessions"))


def key_event_contribution(typed: DataFrame, events=KEY_EVENTS) -> DataFrame:
    from tarmac.functions.columns import medium_part
    k = typed.filter(F.col("event_name").isin(*events))
    return k.groupBy("report_date", source_part("source_medium").alias("source"),
                     medium_part("source_medium").alias("medium"), "event_name").agg(
        F.sum("event_count").alias("events"), F.sum("active_users").alias("active_users"),
        round2(F.sum("purchase_revenue")).alias("revenue"))


def page_source_engagement(typed: DataFrame) -> DataFrame:
    p = typed.filter(F.col("event_name") == "page_view").withColumn("path", normalised_path("page_path"))
    g = p.groupBy(F.trunc("report_date", "month").alias("month"), "path", source_part("source_medium").alias("source")).agg(
        F.sum("event_count").alias("views"), F.sum("active_users").alias("active_users"),
        F.sum("sessions").alias("sessions"), F.sum("engagement_duration").alias("_dur"))
    avg = F.round(F.try_divide(F.col("_dur"), F.nullif(F.col("sessions"), F.lit(0)))).cast("bigint")
    return (g.withColumn("views_per_user", safe_ratio("views", "active_users", 2)).withColumn("avg_seconds", avg)
            .withColumn("engagement_text", engagement_text("avg_seconds")).drop("_dur"))


# Footer navigation entries: (title, navigation URL path).
FOOTER_NAV = (("Home", "/"), ("Blog", "/blog"), ("Flights", "/flights"), ("Search", "/search"))


def contained_entries(paths: DataFrame, nav: DataFrame) -> DataFrame:
    """The longest ``nav_path`` that each different ``path`` contains, with its ``title``; of equally long
    ones the first in the alphabet.  The root entry is only in the root path.

    Each path yields its pieces that start at a slash and are as long as some entry, and pieces meet
    entries by equality, so thousands of entries cost no more comparisons than a few."""
    lengths = with_scalar(paths.select("path").distinct(), nav, F.collect_set(F.length("nav_path")), "_lengths")
    starts = F.filter(F.sequence(F.lit(1), F.length("path")), lambda i: F.substring(F.col("path"), i, F.lit(1)) == "/")
    pieces = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.transform("_lengths", lambda n: F.substring(F.col("path"), i, n)))))
    found = lengths.filter("path != ''").select("path", F.explode(pieces).alias("nav_path")).join(nav, "nav_path")
    found = found.filter((F.col("nav_path") != "/") | (F.col("path") == "/"))
    best = found.groupBy("path").agg(F.min(F.struct((-F.length("nav_path")).alias("_n"), "nav_path", "title")).alias("b"))
    return best.select("path", "b.nav_path", "b.title")


def footer_clicks(typed: DataFrame, spark, nav=FOOTER_NAV) -> DataFrame:
    """Attribute clicked URLs to footer entries by containment (case-insensitive) and total
    clicks per day and title.  A click that contains several entries goes to the longest
    (most specific) one; the root entry only takes exact root clicks."""
    n = spark.createDataFrame(list(nav), "title string, nav_path string")
    c = typed.filter(F.col("event_name") == "click").withColumn("path", normalised_path("page_path"))
    c = c.withColumn("path", F.when(F.col("path") == "", "/").otherwise(F.col("path")))
    j = c.join(contained_entries(c, n), "path")
    j = j.withColumn("secondary", F.col("path") != F.col("nav_path")) \
         .withColumn("sub_page", F.when(F.col("secondary"), F.initcap(F.regexp_replace(
             F.element_at(F.split("path", "/"), -1), "-", " "))))
    return j.groupBy("report_date", "title").agg(
        F.sum("event_count").alias("clicks"), F.sum(F.when(F.col("secondary"), F.col("event_count"))).alias("sub_page_clicks"),
        F.array_join(F.sort_array(F.collect_set("sub_page")), ", ").alias("sub_pages"))
