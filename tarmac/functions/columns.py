"""Column expressions.  Everything here is a built-in Spark expression (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_hash(*cols, sep: str = "|") -> Column:
    """SHA-256 hex of the values cast to text, joined by ``sep``, null as empty text."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def safe_ratio(num, den, digits: int | None = 2) -> Column:
    """num / den rounded, null when the denominator is 0 or null."""
    r = F.try_divide(col_of(num).cast("double"), F.nullif(col_of(den).cast("double"), F.lit(0.0)))
    return F.round(r, digits) if digits is not None else r


def round2(c) -> Column:
    return F.round(col_of(c), 2)


def lower_trim(c) -> Column:
    return F.lower(F.trim(col_of(c)))


def blank_to_null(c) -> Column:
    t = F.trim(col_of(c))
    return F.when(t == "", None).otherwise(col_of(c))


def identity_key(email="email", contact="contact") -> Column:
    """Booking identity: lower-trimmed e-mail, else trimmed contact, else null."""
    return F.coalesce(lower_trim(email), F.trim(col_of(contact)))


def device(type_col="type") -> Column:
    """'Web' for web bookings, 'Mobile' for the apps."""
    return F.when(F.lower(col_of(type_col)) == "web", "Web").otherwise("Mobile")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(col_of(ts))


def month_start(d) -> Column:
    return F.trunc(col_of(d), "month")


def minutes_between(later, earlier) -> Column:
    """Difference of two timestamps in (fractional) minutes, null if either is null."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(60_000_000.0)


def quoted_clock_seconds(c) -> Column:
    """Seconds of day of a clock text such as '"14:15:00"' (quotes optional); null if unparsable."""
    m = F.regexp_extract(col_of(c), r'^\s*"?(\d{1,2}):(\d{2})(?::(\d{2}))?"?\s*$', 0)
    h = (F.regexp_extract(col_of(c), r'^\s*"?(\d{1,2}):', 1)).try_cast("int")
    mi = (F.regexp_extract(col_of(c), r'^\s*"?\d{1,2}:(\d{2})', 1)).try_cast("int")
    s = F.coalesce((F.regexp_extract(col_of(c), r'^\s*"?\d{1,2}:\d{2}:(\d{2})', 1)).try_cast("int"), F.lit(0))
    ok = (m != "") & (h < 24) & (mi < 60) & (s < 60)
    return F.when(ok, h * 3600 + mi * 60 + s).cast("int")


def engagement_text(seconds) -> Column:
    """Render whole seconds as 'Xm Ys'."""
    s = col_of(seconds)
    return F.when(s.isNotNull(),
                  F.concat(F.floor(s / 60).cast("bigint").cast("string"), F.lit("m "),
                           F.pmod(s, F.lit(60)).cast("bigint").cast("string"), F.lit("s")))


def engagement_seconds(text) -> Column:
    """Parse 'Xm Ys' back to seconds; null on anything else."""
    t = col_of(text)
    ok = t.rlike(r"^\d+m \d+s$")
    mins = (F.regexp_extract(t, r"^(\d+)m", 1)).try_cast("bigint")
    secs = (F.regexp_extract(t, r" (\d+)s$", 1)).try_cast("bigint")
    return F.when(ok, mins * 60 + secs)


def normalised_path(c) -> Column:
    """Lower-cased, trimmed page path without 'scheme://host' and without the query string."""
    p = lower_trim(c)
    p = F.regexp_replace(p, r"^[a-z][a-z0-9+.\-]*://[^/]*", "")
    return F.regexp_replace(p, r"\?.*$", "")


def route_parts(path_col) -> tuple[Column, Column]:
    """(origin, destination) from the three searched-route path shapes, null otherwise.

    Shapes: /flights/O-D-YYYY-MM-DD, /flights/flights-from-O-to-D, /flights/O-to-D-flights.
    """
    p = col_of(path_col)
    dated = r"^/flights/([a-z]+)-([a-z]+)-\d{4}-\d{2}-\d{2}/?$"
    from_to = r"^/flights/flights-from-([a-z]+)-to-([a-z]+)/?$"
    to_flights = r"^/flights/([a-z]+)-to-([a-z]+)-flights/?$"
    origin = (F.when(p.rlike(from_to), F.regexp_extract(p, from_to, 1))
              .when(p.rlike(to_flights), F.regexp_extract(p, to_flights, 1))
              .when(p.rlike(dated), F.regexp_extract(p, dated, 1)))
    dest = (F.when(p.rlike(from_to), F.regexp_extract(p, from_to, 2))
            .when(p.rlike(to_flights), F.regexp_extract(p, to_flights, 2))
            .when(p.rlike(dated), F.regexp_extract(p, dated, 2)))
    return origin, dest


def source_part(source_medium) -> Column:
    """The source before ' / ', trimmed (the whole text when there is no separator)."""
    sm = col_of(source_medium)
    return F.when(F.instr(sm, " / ") > 0, F.trim(F.substring_index(sm, " / ", 1))).otherwise(F.trim(sm))


def medium_part(source_medium) -> Column:
    """The medium after the first ' / ', trimmed; null when there is no separator."""
    sm = col_of(source_medium)
    pos = F.instr(sm, " / ")
    return F.when(pos > 0, F.trim(sm.substr(pos + 3, F.length(sm))))


def title_words(c) -> Column:
    """'facebook_feed' -> 'Facebook Feed'."""
    return F.initcap(F.regexp_replace(col_of(c), "_", " "))
