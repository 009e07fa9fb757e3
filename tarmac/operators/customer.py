"""Customer identity operators: login/guest split, repeat status, date of birth, age bands,
user type, guest deviation and the identity similarity classes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import identity_key, lower_trim
from tarmac.operators.sales import gender_from_title

# First label of the mail domain that marks a personal (not business) address.
PERSONAL_DOMAINS = ("gmail", "yahoo", "outlook", "hotmail", "icloud", "ymail", "live")

# Age bands (inclusive bounds); ages above the last band are '64+', anything else 'Unknown'.
AGE_BANDS = ((18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"), (45, 54, "45-54"), (55, 64, "55-64"))


def _account_keys(users: DataFrame):
    """Smallest account id and earliest registration per e-mail key and per contact key."""
    by_email = (users.filter(F.col("email").isNotNull())
                .groupBy(lower_trim("email").alias("_ekey"))
                .agg(F.min("id").alias("_email_uid"), F.min("created_at").alias("_email_reg")))
    by_contact = (users.filter(F.col("contact").isNotNull())
                  .groupBy(F.trim("contact").alias("_ckey"))
                  .agg(F.min("id").alias("_contact_uid"), F.min("created_at").alias("_contact_reg")))
    return by_email, by_contact


def match_accounts(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Attach ``matched_user_id``: the account matching by user id (non-zero), else the
    smallest account with the same e-mail, else with the same contact.

    The OR match is three equi joins on three keys.  The account side is first reduced to
    one row per key, so no join multiplies rows; a key shared by very many bookings (a
    travel desk) is a skewed join key that AQE splits.  Missing keys and user id 0 get a value of
    their own that matches nothing, so guests are spread over all tasks.
    """
    by_email, by_contact = _account_keys(users)
    uid = users.select(F.col("id").alias("_uid"))
    own = F.concat(F.lit("\n"), F.col("id").cast("string"))
    b = bookings.withColumn("_ekey", F.coalesce(lower_trim("email"), own)).withColumn("_ckey", F.coalesce(F.trim("contact"), own))
    account = F.when(F.col("user_id") != 0, F.col("user_id")).otherwise(-F.col("id"))
    b = b.join(uid, (account == F.col("_uid")) & (F.col("user_id") != 0), "left")
    b = b.join(by_email.select("_ekey", "_email_uid"), "_ekey", "left")
    b = b.join(by_contact.select("_ckey", "_contact_uid"), "_ckey", "left")
    return (b.withColumn("matched_user_id", F.coalesce("_uid", "_email_uid", "_contact_uid"))
            .drop("_uid", "_email_uid", "_contact_uid", "_ekey", "_ckey"))


def login_guest_split(bookings: DataFrame, users: DataFrame) -> DataFrame:
    m = match_accounts(bookings, users)
    return m.withColumn("customer_kind", F.when(F.col("matched_user_id").isNotNull(), "Login").otherwise("Guest"))


def login_repeat(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct bookings per registered e-mail of login bookings; New or Repeat."""
    m = match_accounts(bookings.select("id", "booking_id", "user_id", "email", "contact"), users)
    acc = users.select(F.col("id").alias("_aid"), lower_trim("email").alias("identifier"))
    j = m.filter(F.col("matched_user_id").isNotNull()).join(acc, F.col("matched_user_id") == F.col("_aid"))
    g = j.filter(F.col("identifier").isNotNull()).groupBy("identifier").agg(
        F.countDistinct("booking_id").alias("bookings"))
    return g.withColumn("repeat_status", F.when(F.col("bookings") > 1, "Repeat").otherwise("New"))


def parse_calendar_dob(dob="dob", zero_based_month: bool = True) -> F.Column:
    """Date of birth from a serialized Java calendar text (YEAR=, MONTH=, DAY_OF_MONTH=)."""
    c = F.col(dob)
    y = (F.regexp_extract(c, r"(?:^|[^A-Z_])YEAR=(\d+)", 1)).try_cast("int")
    m = (F.regexp_extract(c, r"(?:^|[^A-Z_])MONTH=(\d+)", 1)).try_cast("int")
    d = (F.regexp_extract(c, r"DAY_OF_MONTH=(\d+)", 1)).try_cast("int")
    if zero_based_month:
        m = m + 1
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = y.isNotNull() & m.isNotNull() & d.isNotNull() & (y < 10000)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def age_group(birth="birth_date", as_of: dt.date = dt.date(2025, 1, 1)):
    """(age, band) columns; age = days / 365.25 rounded half away from zero."""
    age = F.round(F.datediff(F.lit(as_of), F.col(birth)) / 365.25).cast("int")
    band = F.lit("Unknown")
    band = F.when(age >= 65, "64+").otherwise(band)
    for lo, hi, label in reversed(AGE_BANDS):
        band = F.when(age.between(lo, hi), label).otherwise(band)
    return age, band


def mail_label(identifier="identifier") -> F.Column:
    """First label of the domain after '@' (null when there is no '@')."""
    i = F.col(identifier)
    return F.when(i.contains("@"), F.split_part(F.split_part(i, F.lit("@"), F.lit(2)), F.lit("."), F.lit(1)))


def user_type(identifier="identifier", personal=PERSONAL_DOMAINS):
    """(user_type, business_name): Individual for phones and personal mail domains."""
    i = F.col(identifier)
    label = mail_label(identifier)
    individual = ~i.contains("@") | label.isin(*personal)
    ut = F.when(i.isNull(), None).when(individual, "Individual").otherwise("Business")
    name = F.when(ut == "Business", F.initcap(label))
    return ut, name


def repeat_status(bookings: DataFrame) -> DataFrame:
    """Distinct bookings per identity and New / Repeat / unidentified per booking row.

    Count per identity by aggregation (partial aggregation on the map side) and a join
    back on the identity; the null identity never joins, so it stays 'unidentified'.
    """
    b = bookings.withColumn("identifier", identity_key())
    counts = (b.filter(F.col("identifier").isNotNull()).groupBy("identifier")
              .agg(F.countDistinct("booking_id").alias("purchases")))
    j = b.join(counts, "identifier", "left")
    st = (F.when(F.col("identifier").isNull(), "unidentified")
          .when(F.col("purchases") > 1, "Repeat").otherwise("New"))
    return j.withColumn("repeat_status", st)


def guest_deviation(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Guest bookings by people already registered (matching e-mail or contact) before."""
    by_email, by_contact = _account_keys(users)
    own = F.concat(F.lit("\n"), F.col("id").cast("string"))  # matches nothing, so guests without a key are spread over all tasks
    g = (bookings.filter(F.col("user_id") == 0)
         .withColumn("_ekey", F.coalesce(lower_trim("email"), own)).withColumn("_ckey", F.coalesce(F.trim("contact"), own)))
    g = g.join(by_email.select("_ekey", "_email_reg"), "_ekey", "left")
    g = g.join(by_contact.select("_ckey", "_contact_reg"), "_ckey", "left")
    reg = F.least("_email_reg", "_contact_reg")
    return (g.withColumn("registered_at", reg)
            .withColumn("deviate", F.when(F.col("registered_at") < F.col("created_at"), 1).otherwise(0))
            .drop("_ekey", "_ckey", "_email_reg", "_contact_reg"))


def similarity_class(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Registered bookings compared with their account: Blanks / Both / Email / Contact /
    BothDiff (disjoint and exhaustive).  Adds be, bc, ue, uc (blank for null, lower, trim)."""
    u = users.select(F.col("id").alias("_uid"), F.col("email").alias("_ue"), F.col("contact").alias("_uc"))
    j = bookings.filter(F.col("user_id") != 0).join(u, F.col("user_id") == F.col("_uid"), "inner")

    def norm(c):
        return F.lower(F.trim(F.coalesce(F.col(c), F.lit(""))))

    j = j.withColumn("be", norm("email")).withColumn("bc", norm("contact")) \
         .withColumn("ue", norm("_ue")).withColumn("uc", norm("_uc"))
    cls = (F.when((F.col("be") == "") & (F.col("bc") == ""), "Blanks")
           .when((F.col("be") == F.col("ue")) & (F.col("bc") == F.col("uc")), "Both")
           .when(F.col("be") == F.col("ue"), "Email")
           .when(F.col("bc") == F.col("uc"), "Contact")
           .otherwise("BothDiff"))
    return j.withColumn("similarity", cls).drop("_uid", "_ue", "_uc")


def buyers(bookings: DataFrame, users: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Who made each booking: the account, if there is one, with its age group, the identifier, how
    they bought, and whether a guest had an account before (``deviate``)."""
    known = F.col("user_id") != 0
    b = guest_deviation(bookings, users).drop("registered_at").unionByName(
        bookings.filter(known | F.col("user_id").isNull()).withColumn("deviate", F.lit(0)))
    _, band = age_group("_born", as_of)
    accounts = users.withColumn("_born", parse_calendar_dob()).select(
        F.col("id").alias("_aid"), lower_trim("email").alias("_mail"), gender_from_title("title").alias("_gender"), band.alias("_band"))
    b = login_guest_split(b, users).join(accounts, F.coalesce("matched_user_id", -F.col("id") - 1) == F.col("_aid"), "left")
    filled = lambda c: F.nullif(c, F.lit(""))
    b = b.withColumn("identifier", F.coalesce(filled(F.col("_mail")), filled(lower_trim("email")), filled(F.trim("contact"))))
    return b.select(
        "id", F.col("matched_user_id").alias("account_id"), "identifier", F.col("customer_kind").alias("user_status"),
        F.when(F.col("user_id") == 0, "Guest").otherwise("Login").alias("transaction_mode"), "deviate", user_type()[0].alias("user_type"),
        F.when(F.coalesce("_gender", F.lit("Other")) == "Other", gender_from_title("title")).otherwise(F.col("_gender")).alias("gender"),
        F.coalesce("_band", F.lit("Unknown")).alias("age_group"))


def with_repetition(customers: DataFrame) -> DataFrame:
    """Adds the number of bookings with the same identifier, and New, Repeat or unidentified."""
    counts = customers.filter(F.col("identifier").isNotNull()).groupBy(F.col("identifier").alias("_who")).agg(F.count_distinct("id").alias("repetition"))
    own = F.concat(F.lit("\n"), F.col("id").cast("string"))
    status = F.when(F.col("repetition").isNull(), "unidentified").when(F.col("repetition") > 1, "Repeat").otherwise("New")
    return customers.join(counts, F.coalesce("identifier", own) == F.col("_who"), "left").drop("_who").withColumn("customer_status", status)
