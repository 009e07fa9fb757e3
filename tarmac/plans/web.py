"""Web analytics jobs over the daily report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import web
from tarmac.plans import round_half_up_sql
from tarmac.sources.tables import read


def _typed(spark, folder):
    return web.typed_report(read(spark, folder, "web_report_rows"))


def _n(c, t="BIGINT"):
    return f"(CASE WHEN lower(trim({c})) IN ('nan', 'none', 'null', '') THEN NULL ELSE try_cast(trim({c}) AS {t}) END)"


_TYPED_SQL = f"""(
  SELECT try_strptime(report_date, '%Y%m%d')::DATE AS report_date, property, event_name, page_path, source_medium,
    device_category, country,
    sum({_n('total_users')}) AS total_users, sum({_n('new_users')}) AS new_users, sum({_n('active_users')}) AS active_users,
    sum({_n('sessions')}) AS sessions, sum({_n('event_count')}) AS event_count,
    sum({_n('engagement_duration')}) AS engagement_duration, sum({_n('purchase_revenue', 'DOUBLE')}) AS purchase_revenue
  FROM (SELECT DISTINCT * FROM web_report_rows)
  GROUP BY 1, 2, 3, 4, 5, 6, 7)"""


def web_report_typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed report table keyed by its dimensions."""
    return _typed(spark, folder).select(*web.REPORT_DIMS, *web.COUNT_METRICS, "purchase_revenue")


WEB_REPORT_TYPED_INGEST_SQL = f"SELECT * FROM {_TYPED_SQL}"


def publish_web_report(spark: SparkSession, folder: str, out: str) -> dict:
    """Merge the typed rows into the stored report table keyed by its dimensions (a rerun
    replaces, never duplicates) and write the daily and the total grain."""
    from pyspark.sql import functions as F
    from tarmac.operators.lake import scd1_merge
    from tarmac.sources.sinks import publish, read_current
    typed = _typed(spark, folder)
    daily_target = f"{out.rstrip('/')}/report_daily"
    existing = read_current(spark, daily_target)
    merged = typed if existing is None else scd1_merge(typed, existing, list(web.REPORT_DIMS)).drop("change_kind")
    daily = publish(merged, daily_target)
    total = merged.groupBy(*[c for c in web.REPORT_DIMS if c != "report_date"]).agg(
        *[F.sum(c).alias(c) for c in (*web.COUNT_METRICS, "purchase_revenue")])
    return {"report_daily": daily, "report_total": publish(total, f"{out.rstrip('/')}/report_total")}


def engagement_time_text(spark: SparkSession, folder: str) -> DataFrame:
    """Average engagement per session as 'Xm Ys' per report date and property."""
    return web.engagement_by_property(_typed(spark, folder)).select(
        "report_date", "property", "sessions", "duration", "avg_seconds", "engagement_text")


ENGAGEMENT_TIME_TEXT_SQL = f"""
WITH g AS (SELECT report_date, property, sum(sessions) AS sessions, sum(engagement_duration) AS duration FROM {_TYPED_SQL} GROUP BY 1, 2),
a AS (SELECT *, round(duration / nullif(sessions, 0))::BIGINT AS avg_seconds FROM g)
SELECT *, CASE WHEN avg_seconds IS NOT NULL THEN (avg_seconds // 60)::VARCHAR || 'm ' || (avg_seconds % 60)::VARCHAR || 's' END AS engagement_text FROM a
"""


def booking_funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel from sessions to purchase with stage ratios."""
    return web.booking_funnel(_typed(spark, folder)).select(
        "report_date", "host", "search", "contact", "payment", "purchase", "host_to_search", "search_to_contact",
        "contact_to_payment", "payment_to_purchase", "conversion")


def _stage(ev):
    return f"coalesce(sum(CASE WHEN event_name = '{ev}' THEN active_users END), 0)"


BOOKING_FUNNEL_CONVERSION_SQL = f"""
WITH g AS (SELECT report_date, {_stage('session_start')} AS host, {_stage('view_search_results')} AS search,
  {_stage('begin_checkout')} AS contact, {_stage('add_payment_info')} AS payment, {_stage('purchase')} AS purchase
  FROM {_TYPED_SQL} GROUP BY 1)
SELECT *, {round_half_up_sql("search / nullif(host, 0)", 2)} AS host_to_search, {round_half_up_sql("contact / nullif(search, 0)", 2)} AS search_to_contact,
  {round_half_up_sql("payment / nullif(contact, 0)", 2)} AS contact_to_payment, {round_half_up_sql("purchase / nullif(payment, 0)", 2)} AS payment_to_purchase,
  {round_half_up_sql("purchase / nullif(host, 0)", 2)} AS conversion FROM g
"""

_PATH = "regexp_replace(regexp_replace(lower(trim(page_path)), '^[a-z][a-z0-9+.\\-]*://[^/]*', ''), '\\?.*$', '')"
_DATED = "'^/flights/([a-z]+)-([a-z]+)-\\d{4}-\\d{2}-\\d{2}/?$'"
_FROM = "'^/flights/flights-from-([a-z]+)-to-([a-z]+)/?$'"
_TOF = "'^/flights/([a-z]+)-to-([a-z]+)-flights/?$'"

_ROUTE_SQL = f"""(
  SELECT * FROM (
    SELECT t.*,
      CASE WHEN regexp_matches(p, {_FROM}) THEN regexp_extract(p, {_FROM}, 1) WHEN regexp_matches(p, {_TOF}) THEN regexp_extract(p, {_TOF}, 1)
           WHEN regexp_matches(p, {_DATED}) THEN regexp_extract(p, {_DATED}, 1) END AS origin,
      CASE WHEN regexp_matches(p, {_FROM}) THEN regexp_extract(p, {_FROM}, 2) WHEN regexp_matches(p, {_TOF}) THEN regexp_extract(p, {_TOF}, 2)
           WHEN regexp_matches(p, {_DATED}) THEN regexp_extract(p, {_DATED}, 2) END AS destination
    FROM (SELECT *, {_PATH} AS p FROM {_TYPED_SQL}) t)
  WHERE origin IS NOT NULL AND destination IS NOT NULL)"""


def route_search_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, users, returning users and events per user by day and searched route."""
    return web.route_search_demand(_typed(spark, folder)).select(
        "report_date", "origin", "destination", "events", "active_users", "returning_users", "events_per_user")


ROUTE_SEARCH_DEMAND_SQL = f"""
WITH g AS (SELECT report_date, origin, destination, sum(event_count) AS events, sum(active_users) AS active_users,
  sum(total_users) - sum(new_users) AS returning_users FROM {_ROUTE_SQL} GROUP BY 1, 2, 3)
SELECT *, {round_half_up_sql("events / nullif(active_users, 0)", 2)} AS events_per_user FROM g
"""


def route_booking_journey(spark: SparkSession, folder: str) -> DataFrame:
    """Users at the search, checkout, payment-info and purchase steps per day and route."""
    return web.route_journey(_typed(spark, folder)).select(
        "report_date", "origin", "destination", "search", "contact", "payment", "purchase", "search_to_purchase")


ROUTE_BOOKING_JOURNEY_SQL = f"""
WITH g AS (SELECT report_date, origin, destination, count(*) FILTER (WHERE event_name = 'view_search_results') AS n,
  {_stage('view_search_results')} AS search, {_stage('begin_checkout')} AS contact, {_stage('add_payment_info')} AS payment,
  {_stage('purchase')} AS purchase FROM {_ROUTE_SQL} GROUP BY 1, 2, 3)
SELECT report_date, origin, destination, search, contact, payment, purchase, {round_half_up_sql("purchase / nullif(search, 0)", 2)} AS search_to_purchase
FROM g WHERE n > 0
"""

_CONTENT = f"""(SELECT *, {_PATH} AS path FROM {_TYPED_SQL})"""
_NOT_JOURNEY = "path NOT LIKE '%/book/%' AND path NOT LIKE '%/payment/%' AND path NOT LIKE '%/search/%'"
_SRC = "CASE WHEN position(' / ' IN source_medium) > 0 THEN trim(split_part(source_medium, ' / ', 1)) ELSE trim(source_medium) END"


def top_pages_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten content pages by views per month with their leading traffic source."""
    return web.top_pages(_typed(spark, folder))


TOP_PAGES_MONTHLY_SQL = f"""
WITH p AS (SELECT date_trunc('month', report_date)::DATE AS month, path, event_count,
             CASE WHEN {_SRC} LIKE '%facebook%' THEN 'facebook' ELSE {_SRC} END AS source
           FROM {_CONTENT} WHERE event_name = 'page_view' AND {_NOT_JOURNEY}),
v AS (SELECT month, path, sum(event_count) AS views FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY views DESC, path ASC)::INT AS rank FROM v),
s AS (SELECT month, path, source, sum(event_count) AS sv FROM p GROUP BY 1, 2, 3),
t AS (SELECT month, path, arg_min(source, (-sv, source)) AS top_source FROM s GROUP BY 1, 2)
SELECT r.month, r.rank, r.path, r.views, t.top_source FROM r LEFT JOIN t USING (month, path) WHERE r.rank <= 10
"""


def channel_purchase_star(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue per day by channel kind and value."""
    return web.channel_values(_typed(spark, folder)).select("report_date", "kind", "value", "purchases", "revenue")


CHANNEL_PURCHASE_STAR_SQL = f"""
WITH p AS (SELECT * FROM {_TYPED_SQL} WHERE event_name = 'purchase'),
x AS (SELECT report_date, 'source_medium' AS kind, source_medium AS value, event_count, purchase_revenue FROM p
      UNION ALL SELECT report_date, 'device', device_category, event_count, purchase_revenue FROM p
      UNION ALL SELECT report_date, 'country', CASE WHEN country IN ('Nepal', 'India') THEN country ELSE 'Other' END,
                       event_count, purchase_revenue FROM p)
SELECT report_date, kind, value, sum(event_count) AS purchases, round(sum(purchase_revenue), 2) AS revenue FROM x GROUP BY 1, 2, 3
"""


def publish_channel_star(spark: SparkSession, folder: str, out: str) -> dict:
    """Write the channel value table (with surrogate keys) and the channel dimension."""
    from tarmac.sources.sinks import publish
    values = web.channel_values(_typed(spark, folder)).withColumn("channel_key", web.channel_key())
    dim = web.channel_dimension(values)
    return {"channel_values": publish(values, f"{out.rstrip('/')}/channel_values"),
            "channel_dim": publish(dim, f"{out.rstrip('/')}/channel_dim")}


def first_time_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning users per day and landing page for first visits."""
    return web.first_time_visitors(_typed(spark, folder)).select(
        "report_date", "path", "new_users", "returning_users", "sessions")


FIRST_TIME_VISITORS_SQL = f"""
SELECT report_date, path, sum(new_users) AS new_users, sum(total_users) - sum(new_users) AS returning_users, sum(sessions) AS sessions
FROM {_CONTENT} WHERE event_name = 'first_visit' AND {_NOT_JOURNEY} GROUP BY 1, 2
"""


def key_event_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Daily key conversion events and users per traffic source and medium."""
    return web.key_event_contribution(_typed(spark, folder)).select(
        "report_date", "source", "medium", "event_name", "events", "active_users", "revenue")


KEY_EVENT_CONTRIBUTION_SQL = f"""
SELECT report_date, {_SRC} AS source,
  CASE WHEN position(' / ' IN source_medium) > 0 THEN trim(substr(source_medium, position(' / ' IN source_medium) + 3)) END AS medium,
  event_name, sum(event_count) AS events, sum(active_users) AS active_users, round(sum(purchase_revenue), 2) AS revenue
FROM {_TYPED_SQL} WHERE event_name IN ('view_item_list', 'add_to_cart', 'view_item', 'purchase') GROUP BY 1, 2, 3, 4
"""


def page_source_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Views, views per user and engagement per page and source by month."""
    return web.page_source_engagement(_typed(spark, folder)).select(
        "month", "path", "source", "views", "active_users", "sessions", "views_per_user", "avg_seconds", "engagement_text")


PAGE_SOURCE_ENGAGEMENT_SQL = f"""
WITH g AS (SELECT date_trunc('month', report_date)::DATE AS month, path, {_SRC} AS source, sum(event_count) AS views,
  sum(active_users) AS active_users, sum(sessions) AS sessions, sum(engagement_duration) AS dur
  FROM {_CONTENT} WHERE event_name = 'page_view' GROUP BY 1, 2, 3),
a AS (SELECT *, {round_half_up_sql("views / nullif(active_users, 0)", 2)} AS views_per_user, round(dur / nullif(sessions, 0))::BIGINT AS avg_seconds FROM g)
SELECT month, path, source, views, active_users, sessions, views_per_user, avg_seconds,
  CASE WHEN avg_seconds IS NOT NULL THEN (avg_seconds // 60)::VARCHAR || 'm ' || (avg_seconds % 60)::VARCHAR || 's' END AS engagement_text
FROM a
"""


def footer_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks attributed to footer navigation entries, totalled per day and title."""
    return web.footer_clicks(_typed(spark, folder), spark)
