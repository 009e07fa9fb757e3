"""Sales mart operators over tickets and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import blank_to_null, device, round2
from tarmac.functions.frames import join_on_keys

# Passenger titles that identify gender (exact, as typed in the booking forms).
MALE_TITLES = ("Mr.", "Mstr", "Mstr.", "Mr")
FEMALE_TITLES = ("Miss", "Miss.", "Mrs", "Mrs.", "Ms", "Ms.")


def consolidate_bookings(bookings: DataFrame) -> DataFrame:
    """Drop *void* copies (guest, no e-mail, no contact) of bookings that also exist as an
    identified row under the same ``booking_id``; keep void rows that have no such twin.

    Adds ``is_void``.  The twin test is a per-``booking_id`` aggregate (partial on every
    task) joined back null-safely, so rows without a booking id form one group as in SQL.
    A window would send each booking id, and all rows with a null id, to a single task;
    the join lets AQE split a hot id instead.
    """
    void = ((F.col("user_id") == 0) & blank_to_null("email").isNull() & blank_to_null("contact").isNull())
    b = bookings.withColumn("is_void", void)
    twins = b.groupBy("booking_id").agg(F.max(F.when(~F.col("is_void"), 1).otherwise(0)).alias("_twin"))
    return join_on_keys(b, twins, ["booking_id"]).filter(~F.col("is_void") | (F.col("_twin") == 0)).drop("_twin")


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets without re-delivered copies (rows equal in id are identical)."""
    return tickets.dropDuplicates(["id"])


def net_revenue(tickets: DataFrame) -> DataFrame:
    """Per booking x sector x currency x class: gross fare, deductions (cashback and
    discounts, null as 0), net revenue, passengers (max pax number) and ticket count.

    Distinct rows are taken after one hash exchange on (group keys, ticket id): that
    partitioning serves both the de-duplication and the per-ticket level of the
    distinct count, so only the small per-group partials shuffle again.  The ticket id
    spreads a hot booking or sector over all tasks."""
    t = (tickets.select("flight_booking_id", "sector", "currency", "class_id", "id", "netfare", "cashback", "discount", "child_discount", "pax_no")
         .repartition("flight_booking_id", "sector", "currency", "class_id", "id").dropDuplicates())
    ded = (F.coalesce("cashback", F.lit(0.0)) + F.coalesce("discount", F.lit(0.0))
           + F.coalesce("child_discount", F.lit(0.0)))
    g = t.groupBy("flight_booking_id", "sector", "currency", "class_id").agg(
        round2(F.sum("netfare")).alias("gross"),
        round2(F.sum(ded)).alias("deductions"),
        F.max("pax_no").alias("pax"),
        F.countDistinct("id").alias("tickets"))
    return g.withColumn("net_revenue", round2(F.col("gross") - F.col("deductions")))


def return_ticket_flag(tickets: DataFrame) -> DataFrame:
    """'Yes' for bookings whose tickets cover more than one distinct sector."""
    g = tickets.groupBy("flight_booking_id").agg(F.countDistinct("sector").alias("sectors"))
    return g.withColumn("return_ticket", F.when(F.col("sectors") > 1, "Yes").otherwise("No"))


def departure_time(date_col="flight_date", time_col="flight_time") -> F.Column:
    """Departure timestamp from 'dd-MMM-yyyy' and 'HH:mm' texts (UTC); null if unparsable."""
    return F.try_to_timestamp(F.concat_ws(" ", F.col(date_col), F.col(time_col)), F.lit("dd-MMM-yyyy HH:mm"))


def booking_lead_time(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Hours and days from booking to departure for each ticket."""
    t = distinct_tickets(tickets).select("id", "flight_booking_id", "flight_date", "flight_time")
    b = bookings.select(F.col("id").alias("_bid"), F.col("created_at").alias("_booked"))
    j = t.join(b, t.flight_booking_id == b._bid, "inner")
    dep = departure_time()
    hours = F.round((F.unix_micros(dep) - F.unix_micros("_booked")) / F.lit(3_600_000_000.0), 2)
    return j.select("id", "flight_booking_id", dep.alias("departure"), hours.alias("lead_hours")).withColumn(
        "lead_days", F.round(F.col("lead_hours") / 24.0, 2))


def hourly_sector_sales(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Hour-grain sales by sector, class, currency, device and booking country."""
    t = tickets.select("id", "flight_booking_id", "sector", "class_id", "currency", "netfare", "pax_no").dropDuplicates()
    b = bookings.select(F.col("id").alias("_bid"), "created_at", "type", "country")
    j = t.join(
        b, F.col("flight_booking_id") == F.col("_bid"), "inner")
    return j.groupBy(
        F.date_trunc("hour", "created_at").alias("sale_hour"), "sector", F.upper("class_id").alias("class_id"),
        "currency", device("type").alias("device"), "country",
    ).agg(
        round2(F.sum("netfare")).alias("revenue"),
        F.countDistinct("flight_booking_id", "pax_no").alias("passengers"),
        F.countDistinct("flight_booking_id").alias("bookings"),
        F.count(F.lit(1)).alias("ticket_rows"))


def normalise_currency(df: DataFrame, amount="netfare", currency="currency", rates=(("INR", "NPR", 1.6),)) -> DataFrame:
    """Convert listed currencies into the home currency at fixed rates (2 dp)."""
    amt = F.col(amount)
    cur = F.col(currency)
    for src, dst, rate in rates:
        amt = F.when(F.col(currency) == src, F.round(F.col(amount) * rate, 2)).otherwise(amt)
        cur = F.when(F.col(currency) == src, F.lit(dst)).otherwise(cur)
    return df.withColumn("amount", amt).withColumn("currency_out", cur)


def gender_from_title(title="title") -> F.Column:
    t = F.col(title)
    return (F.when(t.isin(*MALE_TITLES), "Male").when(t.isin(*FEMALE_TITLES), "Female").otherwise("Other"))


def gateway_name(agency="agency_name", token="GW", sub_suffix=" SUB") -> F.Column:
    """Short gateway name: the third word of gateway agency texts, with the sub-account suffix kept."""
    a = F.col(agency)
    third = F.get(F.split(a, " "), 2)
    g = F.when(F.upper(a).contains(token), F.coalesce(third, a)).otherwise(a)
    return F.when(a.endswith(sub_suffix), F.concat(g, F.lit(sub_suffix))).otherwise(g)


def apply_commission(df: DataFrame, rates: DataFrame, gateway="gateway", amount="net_revenue") -> DataFrame:
    """Net amount after the gateway's commission percentage (missing rate = 0).

    ``rates`` has (gateways, commission) with one row per gateway; it is matched on the
    lower-cased trimmed name.
    """
    r = rates.select(F.lower(F.trim("gateways")).alias("_gw"), F.col("commission").cast("double").alias("_pct"))
    j = df.join(r, F.lower(F.trim(F.col(gateway))) == F.col("_gw"), "left")
    pct = F.coalesce("_pct", F.lit(0.0))
    return (j.withColumn("commission_pct", pct)
            .withColumn("pre_commission", F.col(amount))
            .withColumn("after_commission", F.round(F.col(amount) * (1 - pct / 100.0), 2))
            .drop("_gw", "_pct"))


def country_lookup(spark: SparkSession) -> DataFrame:
    """ISO 3166 alpha-2 code -> English country name, taken from the JVM's locale data.

    A fixed reference table of about 250 rows, built once from the platform rather than typed
    in; safe to broadcast.
    """
    jvm = spark.sparkContext._jvm
    english = jvm.java.util.Locale.ENGLISH
    rows = []
    for code in jvm.java.util.Locale.getISOCountries():
        name = jvm.java.util.Locale("", code).getDisplayCountry(english)
        rows.append((str(code), str(name)))
    return spark.createDataFrame(rows, "code string, country_name string")


def nationality_names(tickets: DataFrame, bookings: DataFrame, lookup: DataFrame, placeholder: str = "XX") -> DataFrame:
    """Country name per ticket: placeholder or missing nationality codes fall back to the
    booking's country; known codes (any case) are translated; unknown codes kept as typed."""
    t = distinct_tickets(tickets).select("id", "flight_booking_id", "nationality")
    b = bookings.select(F.col("id").alias("_bid"), F.col("country").alias("_booking_country"))
    j = t.join(b, F.col("flight_booking_id") == F.col("_bid"), "left")
    code = F.upper(F.trim("nationality"))
    j = j.join(F.broadcast(lookup), code == F.col("code"), "left")
    name = (F.when(code.isNull() | (code == placeholder), F.col("_booking_country"))
            .otherwise(F.coalesce("country_name", F.col("nationality"))))
    return j.select("id", "flight_booking_id", "nationality", name.alias("country_name"))


def combine_sales(tickets: DataFrame, bookings: DataFrame, test_suffix: str = "test") -> DataFrame:
    """Tickets left-joined to consolidated bookings; bookings of test passengers (name ending
    in the suffix) are kept out *inside* the join condition, so their tickets stay, unmatched."""
    b = consolidate_bookings(bookings).select(
        F.col("id").alias("_bid"), F.col("created_at").alias("booked_at"), F.col("type").alias("booking_type"),
        F.col("country").alias("booking_country"), F.col("user_id"), F.col("email"), F.col("contact"),
        F.col("pax_name").alias("_lead_name"))
    t = distinct_tickets(tickets)
    cond = (t.flight_booking_id == b._bid) & ~F.lower(F.trim(b._lead_name)).endswith(test_suffix)
    return t.join(b, cond, "left").drop("_bid", "_lead_name")
