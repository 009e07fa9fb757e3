"""Commerce jobs: booking consolidation, the sales mart pieces and customer identity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import device, identity_key, round2, utc_date
from tarmac.operators import customer, recovery, sales
from tarmac.sources.parts import read_parts, table_home, write_parts
from tarmac.sources.sinks import publish, read_current
from tarmac.sources.tables import read


def booking_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings without void copies that have an identified twin."""
    return sales.consolidate_bookings(read(spark, folder, "bookings")).select(
        "id", "booking_id", "user_id", "email", "contact", "currency", "created_at", "is_void")


BOOKING_CONSOLIDATION_SQL = """
WITH b AS (
  SELECT *, (user_id = 0 AND nullif(trim(email), '') IS NULL AND nullif(trim(contact), '') IS NULL) AS is_void
  FROM bookings)
SELECT id, booking_id, user_id, email, contact, currency, created_at, is_void FROM b
WHERE NOT is_void OR booking_id NOT IN (SELECT booking_id FROM b WHERE NOT is_void)
"""

_CONSOLIDATED_SQL = """
  SELECT * FROM bookings b0
  WHERE NOT (user_id = 0 AND nullif(trim(email), '') IS NULL AND nullif(trim(contact), '') IS NULL)
     OR booking_id NOT IN (SELECT booking_id FROM bookings WHERE NOT (user_id = 0 AND nullif(trim(email), '') IS NULL
                                                                AND nullif(trim(contact), '') IS NULL))
"""


def ticket_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per booking, sector, currency and class after cashback and discounts."""
    return sales.net_revenue(read(spark, folder, "tickets")).select(
        "flight_booking_id", "sector", "currency", "class_id", "gross", "deductions", "net_revenue", "pax", "tickets")


TICKET_NET_REVENUE_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT flight_booking_id, sector, currency, class_id, round(sum(netfare), 2) AS gross,
  round(sum(coalesce(cashback, 0) + coalesce(discount, 0) + coalesce(child_discount, 0)), 2) AS deductions,
  round(round(sum(netfare), 2) - round(sum(coalesce(cashback, 0) + coalesce(discount, 0) + coalesce(child_discount, 0)), 2), 2) AS net_revenue,
  max(pax_no) AS pax, count(DISTINCT id) AS tickets
FROM t GROUP BY 1, 2, 3, 4
"""


def return_ticket_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose tickets cover more than one distinct sector are return trips."""
    return sales.return_ticket_flag(read(spark, folder, "tickets")).select(
        "flight_booking_id", "sectors", "return_ticket")


RETURN_TICKET_FLAG_SQL = """
SELECT flight_booking_id, count(DISTINCT sector) AS sectors,
  CASE WHEN count(DISTINCT sector) > 1 THEN 'Yes' ELSE 'No' END AS return_ticket
FROM tickets GROUP BY 1
"""


def booking_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours and days between booking and departure for each ticket."""
    return sales.booking_lead_time(read(spark, folder, "tickets"), read(spark, folder, "bookings")).select(
        "id", "flight_booking_id", "departure", "lead_hours", "lead_days")


BOOKING_LEAD_TIME_SQL = """
WITH t AS (SELECT DISTINCT id, flight_booking_id, flight_date, flight_time FROM tickets),
j AS (
  SELECT t.id, t.flight_booking_id,
    try_strptime(t.flight_date || ' ' || t.flight_time, '%d-%b-%Y %H:%M')::TIMESTAMP AS departure, b.created_at
  FROM t JOIN bookings b ON t.flight_booking_id = b.id)
SELECT id, flight_booking_id, departure,
  round((epoch_us(departure) - epoch_us(created_at)) / 3600000000.0, 2) AS lead_hours,
  round((round((epoch_us(departure) - epoch_us(created_at)) / 3600000000.0, 2) / 24.0)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS lead_days
FROM j
"""


def hourly_sector_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-grain sales by sector, class, currency, device and booking country."""
    return sales.hourly_sector_sales(read(spark, folder, "tickets"), read(spark, folder, "bookings")).select(
        "sale_hour", "sector", "class_id", "currency", "device", "country", "revenue", "passengers", "bookings",
        "ticket_rows")


HOURLY_SECTOR_SALES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT date_trunc('hour', b.created_at) AS sale_hour, t.sector, upper(t.class_id) AS class_id, t.currency,
  CASE WHEN lower(b.type) = 'web' THEN 'Web' ELSE 'Mobile' END AS device, b.country,
  round(sum(t.netfare), 2) AS revenue, count(DISTINCT (t.flight_booking_id, t.pax_no)) AS passengers,
  count(DISTINCT t.flight_booking_id) AS bookings, count(*) AS ticket_rows
FROM t JOIN bookings b ON t.flight_booking_id = b.id
GROUP BY 1, 2, 3, 4, 5, 6
"""


def sector_partitioned_sales(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The hourly sector sales, written with one part per sector and read back.  A rerun replaces
    the whole table; ``read_parts(spark, out, ["AAA-BBB"])`` reads a sector alone."""
    out = out or table_home(spark, "sector_sales", folder)
    write_parts(hourly_sector_sales(spark, folder), out, F.col("sector"), keep="none")
    return read_parts(spark, out)


SECTOR_PARTITIONED_SALES_SQL = HOURLY_SECTOR_SALES_SQL


def currency_normalised_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket net fares in the home currency (INR converted at 1.6)."""
    t = sales.distinct_tickets(read(spark, folder, "tickets"))
    return sales.normalise_currency(t).select("id", "currency_out", "amount")


CURRENCY_NORMALISED_REVENUE_SQL = """
SELECT DISTINCT id, CASE WHEN currency = 'INR' THEN 'NPR' ELSE currency END AS currency_out,
  CASE WHEN currency = 'INR' THEN round(netfare * 1.6, 2) ELSE netfare END AS amount
FROM tickets
"""


def title_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger gender from the ticket title."""
    t = sales.distinct_tickets(read(spark, folder, "tickets"))
    return t.select("id", "title", sales.gender_from_title().alias("gender"))


TITLE_GENDER_SQL = """
SELECT DISTINCT id, title,
  CASE WHEN title IN ('Mr.', 'Mstr', 'Mstr.', 'Mr') THEN 'Male'
       WHEN title IN ('Miss', 'Miss.', 'Mrs', 'Mrs.', 'Ms', 'Ms.') THEN 'Female' ELSE 'Other' END AS gender
FROM tickets
"""


def payment_gateway_name(spark: SparkSession, folder: str) -> DataFrame:
    """Short gateway name per agency text, with its distinct ticket count."""
    t = read(spark, folder, "tickets")
    return t.groupBy("agency_name").agg(F.countDistinct("id").alias("tickets")).select(
        "agency_name", sales.gateway_name().alias("gateway"), "tickets")


PAYMENT_GATEWAY_NAME_SQL = """
WITH a AS (SELECT agency_name, count(DISTINCT id) AS tickets FROM tickets GROUP BY 1),
g AS (SELECT *, CASE WHEN upper(agency_name) LIKE '%GW%'
                     THEN coalesce(nullif(split_part(agency_name, ' ', 3), ''), agency_name) ELSE agency_name END AS g0
      FROM a)
SELECT agency_name, CASE WHEN agency_name LIKE '% SUB' THEN g0 || ' SUB' ELSE g0 END AS gateway, tickets FROM g
"""


def _example_rates(spark: SparkSession) -> DataFrame:
    """Illustrative commission percentages; pass the contract's rates in production."""
    return spark.createDataFrame([("PAYGATE", 1.5), ("CARDPAY", 2.0), ("CARDPAY SUB", 2.5)],
                                 "gateways string, commission double")


def gateway_commission(spark: SparkSession, folder: str, rates: DataFrame | None = None) -> DataFrame:
    """Net revenue per booking, sector, currency, class and gateway after the gateway's
    commission percentage, keeping the pre-commission value.

    ``rates`` (gateways, commission) defaults to a small illustrative table for the three
    gateway names in the data; pass the real contract rates in production.
    """
    t = read(spark, folder, "tickets").select("id", "flight_booking_id", "sector", "currency", "class_id", "agency_name", "netfare",
                                              "cashback", "discount", "child_discount").dropDuplicates()
    t = t.withColumn("gateway", sales.gateway_name())
    ded = (F.coalesce("cashback", F.lit(0.0)) + F.coalesce("discount", F.lit(0.0))
           + F.coalesce("child_discount", F.lit(0.0)))
    g = t.groupBy("flight_booking_id", "sector", "currency", "class_id", "gateway").agg(
        round2(F.sum("netfare") - F.sum(ded)).alias("net_revenue"))
    return sales.apply_commission(g, rates or _example_rates(spark)).select(
        "flight_booking_id", "sector", "currency", "class_id", "gateway", "commission_pct", "pre_commission",
        "after_commission")


def nationality_country_name(spark: SparkSession, folder: str) -> DataFrame:
    """Country name per ticket from the passenger's nationality code; placeholder codes
    take the booking's country."""
    return sales.nationality_names(read(spark, folder, "tickets"), read(spark, folder, "bookings"),
                                   sales.country_lookup(spark))


def sales_overview_mart(spark: SparkSession, folder: str, rates: DataFrame | None = None) -> DataFrame:
    """Ticket-level sales mart: tickets with consolidated booking attributes (test bookings
    excluded inside the join), home-currency amount, passenger country, gateway with its
    commission percentage and the amount after it, gender, return flag and lead time."""
    tickets = read(spark, folder, "tickets")
    bookings = read(spark, folder, "bookings")
    s = sales.combine_sales(tickets, bookings)
    s = sales.normalise_currency(s)
    s = s.withColumn("gateway", sales.gateway_name()).withColumn("gender", sales.gender_from_title())
    s = sales.apply_commission(s.withColumn("device", device("booking_type")), rates or _example_rates(spark), amount="amount")
    names = sales.country_lookup(spark)
    code = F.upper(F.trim("nationality"))
    s = s.join(F.broadcast(names), code == F.col("code"), "left")
    s = s.withColumn("passenger_country", F.when(code.isNull() | (code == "XX"), F.col("booking_country"))
                     .otherwise(F.coalesce("country_name", "nationality"))).drop("code", "country_name")
    rt = sales.return_ticket_flag(tickets).select(F.col("flight_booking_id").alias("_rb"), "return_ticket")
    s = s.join(rt, F.col("flight_booking_id") == F.col("_rb"), "left").drop("_rb")
    dep = sales.departure_time()
    hours = F.round((F.unix_micros(dep) - F.unix_micros("booked_at")) / F.lit(3_600_000_000.0), 2)
    s = s.withColumn("departure", dep).withColumn("lead_hours", hours).withColumn(
        "lead_days", F.round(F.col("lead_hours") / 24.0, 2))
    return s.select("id", "flight_booking_id", "ticket_no", "sector", "class_id", "currency", "netfare",
                    "currency_out", "amount", "gateway", "commission_pct", "after_commission", "gender", "passenger_country", "device", "booking_country",
                    "return_ticket", "booked_at", "departure", "lead_hours", "lead_days")


# ---------------------------------------------------------------- customer identity

def identity_similarity_class(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of a registered booking's e-mail and contact with its account's."""
    return customer.similarity_class(read(spark, folder, "bookings"), read(spark, folder, "app_users")).select(
        "id", "user_id", "similarity")


IDENTITY_SIMILARITY_CLASS_SQL = """
WITH j AS (
  SELECT b.id, b.user_id, lower(trim(coalesce(b.email, ''))) AS be, lower(trim(coalesce(b.contact, ''))) AS bc,
    lower(trim(coalesce(u.email, ''))) AS ue, lower(trim(coalesce(u.contact, ''))) AS uc
  FROM bookings b JOIN app_users u ON b.user_id = u.id WHERE b.user_id <> 0)
SELECT id, user_id, CASE WHEN be = '' AND bc = '' THEN 'Blanks' WHEN be = ue AND bc = uc THEN 'Both'
  WHEN be = ue THEN 'Email' WHEN bc = uc THEN 'Contact' ELSE 'BothDiff' END AS similarity FROM j
"""


def login_guest_split(spark: SparkSession, folder: str) -> DataFrame:
    """Login when a booking matches an account by user id, e-mail or contact, else Guest."""
    return customer.login_guest_split(read(spark, folder, "bookings"), read(spark, folder, "app_users")).select(
        "id", "matched_user_id", "customer_kind")


_MATCH_SQL = """
  SELECT b.*, coalesce(
      (SELECT min(u.id) FROM app_users u WHERE b.user_id <> 0 AND u.id = b.user_id),
      (SELECT min(u.id) FROM app_users u WHERE lower(trim(u.email)) = lower(trim(b.email))),
      (SELECT min(u.id) FROM app_users u WHERE trim(u.contact) = trim(b.contact))) AS matched_user_id
  FROM bookings b
"""

LOGIN_GUEST_SPLIT_SQL = f"""
WITH m AS ({_MATCH_SQL})
SELECT id, matched_user_id, CASE WHEN matched_user_id IS NOT NULL THEN 'Login' ELSE 'Guest' END AS customer_kind FROM m
"""


def login_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bookings per registered e-mail of login bookings, New or Repeat."""
    return customer.login_repeat(read(spark, folder, "bookings"), read(spark, folder, "app_users")).select(
        "identifier", "bookings", "repeat_status")


LOGIN_REPEAT_SQL = f"""
WITH m AS ({_MATCH_SQL}),
j AS (SELECT m.booking_id, lower(trim(u.email)) AS identifier FROM m JOIN app_users u ON m.matched_user_id = u.id)
SELECT identifier, count(DISTINCT booking_id) AS bookings,
  CASE WHEN count(DISTINCT booking_id) > 1 THEN 'Repeat' ELSE 'New' END AS repeat_status
FROM j WHERE identifier IS NOT NULL GROUP BY 1
"""


def user_dob_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Birth date from the serialized calendar text of each account."""
    return read(spark, folder, "app_users").select("id", customer.parse_calendar_dob().alias("birth_date"))


_DOB_SQL = """
  SELECT id, try_cast(make_date(
      try_cast(nullif(regexp_extract(dob, '(?:^|[^A-Z_])YEAR=(\\d+)', 1), '') AS INT),
      try_cast(nullif(regexp_extract(dob, '(?:^|[^A-Z_])MONTH=(\\d+)', 1), '') AS INT) + 1,
      try_cast(nullif(regexp_extract(dob, 'DAY_OF_MONTH=(\\d+)', 1), '') AS INT)) AS DATE) AS birth_date
  FROM app_users
"""


USER_DOB_PARSE_SQL = _DOB_SQL


def age_group_bands(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Age and age band per account with a known birth date."""
    d = user_dob_parse(spark, folder).filter(F.col("birth_date").isNotNull())
    age, band = customer.age_group("birth_date", as_of)
    return d.select("id", "birth_date", age.alias("age"), band.alias("age_group"))


AGE_GROUP_BANDS_SQL = f"""
WITH d AS ({_DOB_SQL}),
a AS (SELECT id, birth_date, round((DATE '2025-01-01' - birth_date) / 365.25)::INT AS age FROM d WHERE birth_date IS NOT NULL)
SELECT id, birth_date, age, CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
  WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54' WHEN age BETWEEN 55 AND 64 THEN '55-64'
  WHEN age >= 65 THEN '64+' ELSE 'Unknown' END AS age_group FROM a
"""


def user_type_class(spark: SparkSession, folder: str) -> DataFrame:
    """Individual (personal mail domain or phone) or Business per booking identity."""
    b = read(spark, folder, "bookings").withColumn("identifier", identity_key())
    ut, name = customer.user_type()
    return b.select("id", "identifier", ut.alias("user_type"), name.alias("business_name"))


_IDENT = "coalesce(lower(trim(email)), trim(contact))"

USER_TYPE_CLASS_SQL = f"""
WITH b AS (SELECT id, {_IDENT} AS identifier FROM bookings),
l AS (SELECT *, CASE WHEN identifier LIKE '%@%' THEN split_part(split_part(identifier, '@', 2), '.', 1) END AS label FROM b)
SELECT id, identifier,
  CASE WHEN identifier IS NULL THEN NULL
       WHEN identifier NOT LIKE '%@%' OR label IN ('gmail', 'yahoo', 'outlook', 'hotmail', 'icloud', 'ymail', 'live')
       THEN 'Individual' ELSE 'Business' END AS user_type,
  CASE WHEN identifier LIKE '%@%' AND label NOT IN ('gmail', 'yahoo', 'outlook', 'hotmail', 'icloud', 'ymail', 'live')
       THEN upper(left(label, 1)) || lower(substr(label, 2)) END AS business_name
FROM l
"""


def customer_repeat_status(spark: SparkSession, folder: str) -> DataFrame:
    """New, Repeat or unidentified per consolidated booking."""
    b = sales.consolidate_bookings(read(spark, folder, "bookings"))
    return customer.repeat_status(b).select("id", "identifier", "purchases", "repeat_status")


CUSTOMER_REPEAT_STATUS_SQL = f"""
WITH b AS (SELECT id, booking_id, {_IDENT} AS identifier FROM ({_CONSOLIDATED_SQL})),
c AS (SELECT identifier, count(DISTINCT booking_id) AS purchases FROM b WHERE identifier IS NOT NULL GROUP BY 1)
SELECT b.id, b.identifier, c.purchases,
  CASE WHEN b.identifier IS NULL THEN 'unidentified' WHEN c.purchases > 1 THEN 'Repeat' ELSE 'New' END AS repeat_status
FROM b LEFT JOIN c ON b.identifier = c.identifier
"""


def guest_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Guest bookings by people who had registered an account before buying."""
    return customer.guest_deviation(read(spark, folder, "bookings"), read(spark, folder, "app_users")).select(
        "id", "registered_at", "deviate")


GUEST_DEVIATION_SQL = """
WITH g AS (
  SELECT b.id, b.created_at, least(
      (SELECT min(u.created_at) FROM app_users u WHERE lower(trim(u.email)) = lower(trim(b.email))),
      (SELECT min(u.created_at) FROM app_users u WHERE trim(u.contact) = trim(b.contact))) AS registered_at
  FROM bookings b WHERE b.user_id = 0)
SELECT id, registered_at, CASE WHEN registered_at < created_at THEN 1 ELSE 0 END AS deviate FROM g
"""


def guest_repeat_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """For guest bookings, the identifier (e-mail, contact or user id) that best links their
    repeat purchases, and New / Repeat from it.

    Counts of distinct bookings are taken per e-mail, per contact and per user id; the
    identifier is the one whose count is largest (e-mail on ties with contact, user id only
    when strictly larger than e-mail), falling back to whatever identity exists.
    """
    b = customer.login_guest_split(read(spark, folder, "bookings"), read(spark, folder, "app_users"))
    g = (b.filter(F.col("customer_kind") == "Guest")
         .withColumn("_e", F.lower(F.trim("email"))).withColumn("_c", F.trim("contact")))
    ce = g.filter(F.col("_e").isNotNull()).groupBy("_e").agg(F.countDistinct("booking_id").alias("count_email"))
    cc = g.filter(F.col("_c").isNotNull()).groupBy("_c").agg(F.countDistinct("booking_id").alias("count_contact"))
    cu = g.filter(F.col("user_id") != 0).groupBy("user_id").agg(F.countDistinct("booking_id").alias("count_user"))
    g = g.join(ce, "_e", "left").join(cc, "_c", "left").join(cu, "user_id", "left")
    e, c, u = (F.coalesce(F.col(x), F.lit(0)) for x in ("count_email", "count_contact", "count_user"))
    pick = (F.when((e > 0) & (e >= c) & (e >= u), "email")
            .when((c > 0) & (c > e) & (c >= u), "contact")
            .when(u > 0, "user_id"))
    ident = (F.when(pick == "email", F.col("_e")).when(pick == "contact", F.col("_c"))
             .when(pick == "user_id", F.col("user_id").cast("string")))
    cnt = F.when(pick == "email", e).when(pick == "contact", c).when(pick == "user_id", u)
    return g.select("id", "booking_id", pick.alias("identifier_kind"), ident.alias("identifier"),
                    cnt.alias("purchases"),
                    F.when(ident.isNull(), "unidentified").when(cnt > 1, "Repeat").otherwise("New").alias(
                        "repeat_status"))


def customer_master_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every sale (booking, sector and currency) with who bought it: account, identifier, guest or
    login, new or repeat, private or business, gender and age group.

    Writes the customers of all sold bookings to the table ``customers`` under ``out``, and from
    that the reporting table ``master``, which is returned.  Each ticket counts once."""
    out = out or table_home(spark, "customer_master", folder)
    tickets = read(spark, folder, "tickets").select("id", "flight_booking_id", "sector", "currency", "netfare").dropDuplicates(["id"])
    sold = tickets.select(F.col("flight_booking_id").alias("id")).distinct()
    bookings = sales.consolidate_bookings(read(spark, folder, "bookings")).join(sold, "id", "left_semi")
    publish(customer.buyers(bookings, read(spark, folder, "app_users")), f"{out}/customers")
    customers = customer.with_repetition(read_current(spark, f"{out}/customers"))
    revenue = tickets.groupBy("flight_booking_id", "sector", "currency").agg(round2(F.sum("netfare")).alias("revenue"))
    publish(revenue.join(customers, F.col("flight_booking_id") == F.col("id")).select(
        "flight_booking_id", "sector", "currency", "account_id", "identifier", "user_status", "transaction_mode", "deviate",
        "customer_status", "repetition", "user_type", "gender", "age_group", "revenue"), f"{out}/master")
    return read_current(spark, f"{out}/master")


def _gender_sql(title: str) -> str:
    return (f"CASE WHEN {title} IN ('Mr.', 'Mstr', 'Mstr.', 'Mr') THEN 'Male' "
            f"WHEN {title} IN ('Miss', 'Miss.', 'Mrs', 'Mrs.', 'Ms', 'Ms.') THEN 'Female' ELSE 'Other' END")


CUSTOMER_MASTER_BUILD_SQL = f"""
WITH t AS (SELECT flight_booking_id, sector, currency, round(sum(netfare), 2) AS revenue FROM (SELECT DISTINCT * FROM tickets) GROUP BY ALL),
l AS ({LOGIN_GUEST_SPLIT_SQL}), d AS ({GUEST_DEVIATION_SQL}), a AS ({AGE_GROUP_BANDS_SQL}),
c AS (SELECT b.id, b.user_id, l.matched_user_id AS account_id, l.customer_kind AS user_status, coalesce(d.deviate, 0) AS deviate,
    coalesce(nullif(lower(trim(u.email)), ''), nullif(lower(trim(b.email)), ''), nullif(trim(b.contact), '')) AS identifier,
    coalesce(nullif({_gender_sql('u.title')}, 'Other'), {_gender_sql('b.title')}) AS gender, coalesce(a.age_group, 'Unknown') AS age_group
  FROM ({_CONSOLIDATED_SQL}) b JOIN l ON l.id = b.id LEFT JOIN d ON d.id = b.id LEFT JOIN app_users u ON u.id = l.matched_user_id
  LEFT JOIN a ON a.id = l.matched_user_id WHERE b.id IN (SELECT flight_booking_id FROM tickets)),
n AS (SELECT identifier, count(*) AS repetition FROM c WHERE identifier IS NOT NULL GROUP BY 1)
SELECT t.flight_booking_id, t.sector, t.currency, account_id, c.identifier, user_status,
  CASE WHEN user_id = 0 THEN 'Guest' ELSE 'Login' END AS transaction_mode, deviate::INT AS deviate,
  CASE WHEN repetition IS NULL THEN 'unidentified' WHEN repetition > 1 THEN 'Repeat' ELSE 'New' END AS customer_status, repetition,
  CASE WHEN c.identifier IS NULL THEN NULL
       WHEN NOT contains(c.identifier, '@') OR split_part(split_part(c.identifier, '@', 2), '.', 1)
         IN ('gmail', 'yahoo', 'outlook', 'hotmail', 'icloud', 'ymail', 'live') THEN 'Individual' ELSE 'Business' END AS user_type,
  gender, age_group, revenue
FROM t JOIN c ON c.id = t.flight_booking_id LEFT JOIN n ON n.identifier = c.identifier
"""
