"""Paid advertising jobs over ``ad_insights``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import ads
from tarmac.plans import round_half_up_sql
from tarmac.functions.frames import cut_lineage
from tarmac.sources.sinks import publish_all
from tarmac.sources.tables import read


def _ins(spark, folder):
    return read(spark, folder, "ad_insights")


def ad_action_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ad action with its ad, date and breakdown attributes."""
    return ads.action_rows(_ins(spark, folder))


AD_ACTION_ROWS_SQL = """
SELECT date_start, campaign_id, adset_id, ad_id, publisher_platform, platform_position, gender, age,
  a.action_type AS action_type, try_cast(a.value AS BIGINT) AS value
FROM (SELECT *, unnest(actions) AS a FROM ad_insights)
"""


def publish_ad_actions(spark: SparkSession, folder: str, out: str) -> str:
    """Merge the insight rows into the stored insight table keyed by date, ad and breakdown
    (reruns replace rows instead of adding them), then write the action rows from it."""
    from tarmac.operators.lake import scd1_merge
    from tarmac.sources.sinks import publish, read_current
    keys = ["date_start", "ad_id", "publisher_platform", "platform_position", "gender", "age"]
    base = f"{out.rstrip('/')}/insights"
    incoming = _ins(spark, folder).dropDuplicates(keys)
    existing = read_current(spark, base)
    merged = incoming if existing is None else scd1_merge(incoming, existing, keys).drop("change_kind")
    publish(merged, base)
    return publish(ads.action_rows(merged), f"{out.rstrip('/')}/actions")


def ad_conversion_values(spark: SparkSession, folder: str) -> DataFrame:
    """Daily conversion counts per ad for the tracked booking events."""
    return ads.conversion_values(_ins(spark, folder)).select("date_start", "ad_id", "event", "value")


AD_CONVERSION_VALUES_SQL = """
WITH a AS (SELECT date_start, ad_id, x.action_type AS t, try_cast(x.value AS BIGINT) AS v
           FROM (SELECT *, unnest(actions) AS x FROM ad_insights WHERE publisher_platform IS NOT NULL)),
e AS (SELECT *, CASE WHEN t LIKE '%fb_pixel_search' THEN 'Search' WHEN t LIKE '%fb_pixel_initiate_checkout' THEN 'Initiate Checkout'
                     WHEN t LIKE '%fb_pixel_add_payment_info' THEN 'Add Payment Info' WHEN t LIKE '%fb_pixel_purchase' THEN 'Purchase'
                     WHEN t = 'link_click' THEN 'Link Click' END AS event FROM a)
SELECT date_start, ad_id, event, sum(v) AS value FROM e WHERE event IS NOT NULL GROUP BY 1, 2, 3
"""


def ad_performance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivery per ad with click-through rate and cost per click."""
    return ads.daily_performance(_ins(spark, folder)).select(
        "date_start", "ad_id", "adset_id", "campaign_id", "impressions", "reach", "clicks", "spend", "ctr", "cpc")


AD_PERFORMANCE_DAILY_SQL = f"""
WITH g AS (SELECT date_start, ad_id, max(adset_id) AS adset_id, max(campaign_id) AS campaign_id, sum(impressions)::BIGINT AS impressions,
  sum(reach)::BIGINT AS reach, sum(clicks)::BIGINT AS clicks, round(sum(spend), 2) AS spend
  FROM ad_insights WHERE publisher_platform IS NOT NULL GROUP BY 1, 2)
SELECT *, {round_half_up_sql("clicks / nullif(impressions, 0)", 4)} AS ctr, {round_half_up_sql("spend / nullif(clicks, 0)", 2)} AS cpc FROM g
"""


def platform_position_label(spark: SparkSession, folder: str) -> DataFrame:
    """Readable placement label per publisher platform and position."""
    d = _ins(spark, folder).select("publisher_platform", "platform_position").dropna().distinct()
    return d.withColumn("label", ads.position_label())


def _initcap(expr):
    return f"""array_to_string(list_transform(string_split({expr}, ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')"""


PLATFORM_POSITION_LABEL_SQL = f"""
WITH d AS (SELECT DISTINCT publisher_platform, platform_position FROM ad_insights
           WHERE publisher_platform IS NOT NULL AND platform_position IS NOT NULL),
r AS (SELECT *, CASE WHEN starts_with(platform_position, publisher_platform) THEN platform_position
                     ELSE publisher_platform || '_' || platform_position END AS raw FROM d)
SELECT publisher_platform, platform_position, {_initcap("replace(raw, '_', ' ')")} AS label FROM r
"""


def ad_budget_type(spark: SparkSession, folder: str) -> DataFrame:
    """Effective daily or lifetime budget per ad set."""
    return ads.budget(_ins(spark, folder))


def _b(c):
    return f"max(CASE WHEN try_cast({c} AS BIGINT) = 0 THEN NULL ELSE try_cast({c} AS BIGINT) END)"


AD_BUDGET_TYPE_SQL = f"""
WITH l AS (SELECT * FROM ad_insights i WHERE date_start = (SELECT max(date_start) FROM ad_insights j WHERE j.adset_id = i.adset_id)),
g AS (SELECT adset_id, max(campaign_id) AS campaign_id, {_b('adset_daily_budget')} AS ad_d, {_b('adset_lifetime_budget')} AS ad_l,
        {_b('campaign_daily_budget')} AS c_d, {_b('campaign_lifetime_budget')} AS c_l FROM l GROUP BY 1)
SELECT adset_id, campaign_id,
  CASE WHEN coalesce(ad_d, c_d) IS NOT NULL THEN 'Daily' WHEN coalesce(ad_l, c_l) IS NOT NULL THEN 'Lifetime' END AS budget_type,
  round(coalesce(ad_d, c_d, ad_l, c_l) / 100.0, 2) AS amount
FROM g
"""


def ad_entity_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest campaign, ad set and ad attributes per ad."""
    return ads.entity_dimensions(_ins(spark, folder)).select("ad_id", *ads.ENTITY_ATTRS, "first_date", "last_date")


AD_ENTITY_DIMENSIONS_SQL = """
WITH l AS (SELECT * FROM ad_insights i WHERE date_start = (SELECT max(date_start) FROM ad_insights j WHERE j.ad_id = i.ad_id))
SELECT l.ad_id, max(adset_id) AS adset_id, max(campaign_id) AS campaign_id, max(ad_name) AS ad_name, max(ad_status) AS ad_status,
  max(adset_name) AS adset_name, max(adset_status) AS adset_status, max(campaign_name) AS campaign_name,
  max(campaign_status) AS campaign_status, max(objective) AS objective, max(campaign_stop_time) AS campaign_stop_time,
  (SELECT min(date_start) FROM ad_insights a WHERE a.ad_id = l.ad_id) AS first_date,
  (SELECT max(date_start) FROM ad_insights a WHERE a.ad_id = l.ad_id) AS last_date
FROM l GROUP BY l.ad_id
"""


def ad_status_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Effective status and objective category per ad from its latest attributes."""
    d = ads.entity_dimensions(_ins(spark, folder))
    return ads.ad_status(d).select("ad_id", "campaign_status", "adset_status", "ad_status", "campaign_stop_time",
                                   "last_date", "effective_status", "category")


def ad_objective_category(spark: SparkSession, folder: str) -> DataFrame:
    """Objective and objective category per ad (latest attributes)."""
    d = ads.entity_dimensions(_ins(spark, folder))
    return d.filter(F.col("ad_id").isNotNull()).select("ad_id", "adset_id", "campaign_id", "objective",
                                                       ads.objective_category().alias("category"))


AD_OBJECTIVE_CATEGORY_SQL = f"""
SELECT ad_id, adset_id, campaign_id, objective, category FROM ({AD_ENTITY_DIMENSIONS_SQL}) d
LEFT JOIN (VALUES {", ".join(f"('{o}', '{c}')" for c, names in ads.OBJECTIVES.items() for o in names)}) k(name, category)
  ON name = upper(trim(objective)) WHERE ad_id IS NOT NULL
"""


def targeting_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every scalar leaf of each ad's targeting spec with its path and value."""
    return ads.targeting_leaves(_ins(spark, folder))


TARGETING_FLATTEN_SQL = """
WITH d AS (SELECT DISTINCT ad_id, targeting FROM ad_insights WHERE json_valid(targeting)),
t AS (SELECT d.ad_id, d.targeting, j.fullkey, j.type, j.value FROM d, json_tree(d.targeting) j)
SELECT ad_id, targeting,
  ltrim(regexp_replace(substr(fullkey, 2), '\\[(\\d+)\\]', '.\\1', 'g'), '.') AS path,
  CASE WHEN type = 'NULL' THEN NULL WHEN type = 'VARCHAR' THEN value ->> '$' ELSE value::VARCHAR END AS value
FROM t WHERE type NOT IN ('OBJECT', 'ARRAY')
"""


def video_quartile_views(spark: SparkSession, folder: str) -> DataFrame:
    """Video views reaching each quartile per ad and day."""
    return ads.quartile_views(_ins(spark, folder)).select("date_start", "ad_id", "quartile", "views")


VIDEO_QUARTILE_VIEWS_SQL = """
WITH p AS (SELECT * FROM ad_insights WHERE publisher_platform IS NOT NULL),
x AS (SELECT date_start, ad_id, 'P25' AS quartile, unnest(video_p25_watched_actions) AS a FROM p
      UNION ALL SELECT date_start, ad_id, 'P50', unnest(video_p50_watched_actions) FROM p
      UNION ALL SELECT date_start, ad_id, 'P75', unnest(video_p75_watched_actions) FROM p
      UNION ALL SELECT date_start, ad_id, 'P95', unnest(video_p95_watched_actions) FROM p)
SELECT date_start, ad_id, quartile, sum(try_cast(a.value AS BIGINT)) AS views FROM x WHERE a.action_type = 'video_view' GROUP BY 1, 2, 3
"""


def ad_recall_by_demographic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ad recallers and recall rate per ad, day, gender and age band."""
    return ads.recall_by_demographic(_ins(spark, folder)).select(
        "date_start", "ad_id", "gender", "age", "reach", "recallers", "recall_rate")


AD_RECALL_BY_DEMOGRAPHIC_SQL = f"""
WITH g AS (SELECT date_start, ad_id, lower(gender) AS gender, age, sum(reach)::BIGINT AS reach,
  sum(estimated_ad_recallers)::BIGINT AS recallers FROM ad_insights WHERE gender IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, {round_half_up_sql("recallers / nullif(reach, 0)", 4)} AS recall_rate FROM g
"""


def ad_awareness_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    """What ads achieved per placement, with estimated recall for awareness ads."""
    return ads.awareness_by_placement(_ins(spark, folder)).select(
        "date_start", "ad_id", "objective", "platform", "position", "action", "value", "reach", "recallers", "recall_rate")


AD_AWARENESS_BY_PLACEMENT_SQL = f"""
WITH p AS (SELECT *, lower(publisher_platform) AS platform, lower(platform_position) AS position FROM ad_insights WHERE publisher_platform IS NOT NULL),
a AS (SELECT date_start, ad_id, objective, platform, position,
        array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split(replace(x.action_type, '_', ' '), ' ')], ' ') AS action,
        sum(try_cast(x.value AS BIGINT))::BIGINT AS value FROM (SELECT *, unnest(actions) AS x FROM p) GROUP BY 1, 2, 3, 4, 5, 6),
r AS (SELECT date_start, ad_id, objective, platform, position, sum(reach)::BIGINT AS reach,
        CASE WHEN objective = 'OUTCOME_AWARENESS' THEN sum(estimated_ad_recallers)::BIGINT END AS recallers FROM p GROUP BY 1, 2, 3, 4, 5)
SELECT a.*, reach, recallers, {round_half_up_sql("recallers / nullif(reach, 0)", 4)} AS recall_rate
FROM a JOIN r ON a.date_start IS NOT DISTINCT FROM r.date_start AND a.ad_id IS NOT DISTINCT FROM r.ad_id AND a.objective IS NOT DISTINCT FROM r.objective
  AND a.platform = r.platform AND a.position IS NOT DISTINCT FROM r.position
"""


def publish_ad_awareness(spark: SparkSession, folder: str, out: str) -> dict:
    """Write action values and recallers apart, in one folder per objective, without sales objectives."""
    rows = cut_lineage(ad_awareness_by_placement(spark, folder).filter(~F.coalesce(F.contains("objective", F.lit("SALES")), F.lit(False))))
    people = rows.drop("action", "value").distinct().filter("recallers is not null")
    return publish_all({"actions": rows.drop("reach", "recallers", "recall_rate"), "recallers": people}, out,
                       {"actions": "objective", "recallers": "objective"})
