"""Paid advertising operators over daily ad insight rows (placement and demographic
breakdowns of the same delivery)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import safe_ratio, title_words
from tarmac.functions.frames import join_on_keys
from tarmac.functions.json_leaves import leaves_of

PARENT_ATTRS = ("date_start", "campaign_id", "adset_id", "ad_id", "publisher_platform", "platform_position", "gender",
                "age")
# Conversion events tracked for booking: action type suffix (or exact type) -> event label.
CONVERSION_EVENTS = (("fb_pixel_search", "Search"), ("fb_pixel_initiate_checkout", "Initiate Checkout"),
                     ("fb_pixel_add_payment_info", "Add Payment Info"), ("fb_pixel_purchase", "Purchase"))
EXACT_EVENTS = (("link_click", "Link Click"),)
QUARTILES = (("video_p25_watched_actions", "P25"), ("video_p50_watched_actions", "P50"),
             ("video_p75_watched_actions", "P75"), ("video_p95_watched_actions", "P95"))


def placements(ins: DataFrame) -> DataFrame:
    """Placement breakdown rows (each breakdown splits the same delivery, so totals use one)."""
    return ins.filter(F.col("publisher_platform").isNotNull())


def demographics(ins: DataFrame) -> DataFrame:
    return ins.filter(F.col("gender").isNotNull())


def action_rows(ins: DataFrame, col: str = "actions") -> DataFrame:
    """One row per list element with the parent attributes; value as bigint (null if not a number)."""
    x = ins.select(*PARENT_ATTRS, F.explode(col).alias("_a"))
    return x.select(*PARENT_ATTRS, F.col("_a.action_type").alias("action_type"),
                    F.col("_a.value").try_cast("bigint").alias("value"))


def conversion_event(action_type="action_type") -> F.Column:
    a = F.col(action_type)
    e = F.lit(None).cast("string")
    for exact, label in reversed(EXACT_EVENTS):
        e = F.when(a == exact, label).otherwise(e)
    for suffix, label in reversed(CONVERSION_EVENTS):
        e = F.when(a.endswith(suffix), label).otherwise(e)
    return e


def conversion_values(ins: DataFrame) -> DataFrame:
    a = action_rows(placements(ins)).withColumn("event", conversion_event()).filter(F.col("event").isNotNull())
    return a.groupBy("date_start", "ad_id", "event").agg(F.sum("value").alias("value"))


def daily_performance(ins: DataFrame) -> DataFrame:
    p = placements(ins).groupBy("date_start", "ad_id").agg(
        F.max("adset_id").alias("adset_id"), F.max("campaign_id").alias("campaign_id"),
        F.sum("impressions").alias("impressions"), F.sum("reach").alias("reach"), F.sum("clicks").alias("clicks"),
        F.round(F.sum("spend"), 2).alias("spend"))
    ctr = F.round(F.try_divide(F.col("clicks").cast("double"), F.nullif(F.col("impressions"), F.lit(0))), 4)
    cpc = F.round(F.try_divide(F.col("spend"), F.nullif(F.col("clicks"), F.lit(0))), 2)
    return p.withColumn("ctr", ctr).withColumn("cpc", cpc)


def position_label(platform="publisher_platform", position="platform_position") -> F.Column:
    """'facebook' + 'feed' -> 'Facebook Feed'; positions already prefixed by the platform keep it once."""
    raw = F.when(F.col(position).startswith(F.col(platform)), F.col(position)).otherwise(
        F.concat(F.col(platform), F.lit("_"), F.col(position)))
    return title_words(raw)


def latest_rows(ins: DataFrame, key: str) -> DataFrame:
    """Rows of each ``key`` at its latest ``date_start`` (a per-key maximum joined back, so a
    key with very many rows is split by AQE's skew handling instead of sorted in one task)."""
    last = ins.groupBy(key).agg(F.max("date_start").alias("_last"))
    return ins.join(last, key, "inner").filter(F.col("date_start") == F.col("_last")).drop("_last")


def _budget(c):
    v = F.col(c).try_cast("bigint")
    return F.when(v == 0, None).otherwise(v)


def budget(ins: DataFrame) -> DataFrame:
    """Effective daily or lifetime budget per ad set, falling back to the campaign's."""
    last = latest_rows(ins, "adset_id")
    g = last.groupBy("adset_id").agg(
        F.max("campaign_id").alias("campaign_id"),
        *[F.max(_budget(c)).alias(c) for c in ("adset_daily_budget", "adset_lifetime_budget", "campaign_daily_budget",
                                             "campaign_lifetime_budget")])
    daily = F.coalesce("adset_daily_budget", "campaign_daily_budget")
    life = F.coalesce("adset_lifetime_budget", "campaign_lifetime_budget")
    btype = F.when(daily.isNotNull(), "Daily").when(life.isNotNull(), "Lifetime")
    amount = F.round(F.coalesce(daily, life) / 100.0, 2)
    return g.select("adset_id", "campaign_id", btype.alias("budget_type"), amount.alias("amount"))


ENTITY_ATTRS = ("adset_id", "campaign_id", "ad_name", "ad_status", "adset_name", "adset_status", "campaign_name",
                "campaign_status", "objective", "campaign_stop_time")


def entity_dimensions(ins: DataFrame) -> DataFrame:
    span = ins.groupBy("ad_id").agg(F.min("date_start").alias("first_date"), F.max("date_start").alias("last_date"))
    last = latest_rows(ins, "ad_id").groupBy("ad_id").agg(*[F.max(c).alias(c) for c in ENTITY_ATTRS])
    return last.join(span, "ad_id", "inner")


#: Campaign objectives by category: the present ones (OUTCOME_...) and those they replaced.
OBJECTIVES = {
    "Awareness": ["OUTCOME_AWARENESS", "BRAND_AWARENESS", "REACH", "STORE_VISITS"],
    "Traffic": ["OUTCOME_TRAFFIC", "LINK_CLICKS"],
    "Engagement": ["OUTCOME_ENGAGEMENT", "POST_ENGAGEMENT", "PAGE_LIKES", "EVENT_RESPONSES", "VIDEO_VIEWS", "MESSAGES"],
    "Leads": ["OUTCOME_LEADS", "LEAD_GENERATION"],
    "App Promotion": ["OUTCOME_APP_PROMOTION", "APP_INSTALLS"],
    "Sales": ["OUTCOME_SALES", "CONVERSIONS", "PRODUCT_CATALOG_SALES"],
}


def objective_category(objective="objective", categories: dict[str, list[str]] = OBJECTIVES) -> F.Column:
    """The category that lists the objective, in any case; null for others."""
    o = F.upper(F.trim(objective))
    return F.coalesce(*[F.when(o.isin(names), category) for category, names in categories.items()])


def ad_status(dims: DataFrame, as_of_col="last_date") -> DataFrame:
    """Effective status per ad: for active campaigns without an end, the shared status when
    campaign, ad set and ad agree, PAUSED when the ad set or ad is paused, else 'undefined';
    for the rest, PAUSED when the campaign's stop time has passed (at the ad's last day)
    while it still reads ACTIVE, else the campaign status."""
    c, s, a = F.col("campaign_status"), F.col("adset_status"), F.col("ad_status")
    open_active = (c == "ACTIVE") & F.col("campaign_stop_time").isNull()
    agree = (c == s) & (s == a)
    st_open = F.when(agree, c).when((s == "PAUSED") | (a == "PAUSED"), "PAUSED").otherwise("undefined")
    expired = F.col("campaign_stop_time") < F.col(as_of_col).cast("timestamp")
    st_other = F.when(expired & (c == "ACTIVE"), "PAUSED").otherwise(c)
    return dims.withColumn("effective_status", F.when(open_active, st_open).otherwise(st_other)) \
        .withColumn("category", objective_category())


def targeting_leaves(ins: DataFrame) -> DataFrame:
    d = ins.select("ad_id", "targeting").distinct()
    return d.select("ad_id", "targeting", F.inline(leaves_of("targeting")))


def quartile_views(ins: DataFrame) -> DataFrame:
    p = placements(ins)
    tagged = F.array(*[F.struct(F.lit(tag).alias("quartile"), F.col(c).alias("items")) for c, tag in QUARTILES])
    x = p.select("date_start", "ad_id", F.explode(tagged).alias("_q")).select(
        "date_start", "ad_id", "_q.quartile", F.explode("_q.items").alias("_a"))
    x = x.filter(F.col("_a.action_type") == "video_view")
    return x.groupBy("date_start", "ad_id", "quartile").agg(F.sum(F.col("_a.value").try_cast("bigint")).alias("views"))


def recall_by_demographic(ins: DataFrame) -> DataFrame:
    d = demographics(ins).groupBy("date_start", "ad_id", F.lower("gender").alias("gender"), "age").agg(
        F.sum("reach").alias("reach"), F.sum("estimated_ad_recallers").alias("recallers"))
    return d.withColumn("recall_rate", F.round(F.try_divide(F.col("recallers").cast("double"),
                                                            F.nullif(F.col("reach"), F.lit(0))), 4))


def awareness_by_placement(ins: DataFrame, awareness: str = "OUTCOME_AWARENESS") -> DataFrame:
    """Action counts per day, ad, objective and placement, with the reach of the placement and, for
    awareness ads, the people estimated to recall the ad."""
    keys = ["date_start", "ad_id", "objective", "platform", "position"]
    p = placements(ins).withColumn("platform", F.lower("publisher_platform")).withColumn("position", F.lower("platform_position"))
    name = F.initcap(F.translate("_a.action_type", "_", " "))
    actions = p.select(*keys, F.explode("actions").alias("_a")).groupBy(*keys, name.alias("action")).agg(
        F.sum(F.col("_a.value").try_cast("bigint")).alias("value"))
    people = p.groupBy(*keys).agg(F.sum("reach").alias("reach"), F.sum("estimated_ad_recallers").alias("_recallers"))
    return (join_on_keys(actions, people, keys)
            .withColumn("recallers", F.when(F.col("objective") == awareness, F.col("_recallers"))).drop("_recallers")
            .withColumn("recall_rate", safe_ratio("recallers", "reach", 4)))
