"""Personal data: strict patterns, and looser candidates that boosted trees accept or refuse.

High-recall patterns propose spans that may overlap.  Gradient-boosted trees learn what personal data
looks like from the strictly valid spans, rewritten in the looser forms that people use (``at`` for
``@``, phone numbers without ``+`` and country code), against numbers and phrases that are known to be
something else: dates, amounts, plain ids, ends of sentences.  A candidate counts if its score is
above a threshold calibrated on held-out examples.  Built from SQL functions and Spark's own tree learner.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.frames import cut_lineage

#: Possessive quantifiers keep very long runs linear and match the same strings.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Whatever has the look of a kind: addresses written out, numbers in groups, cards side by side.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?:\x20?(?:@|[\[(]at[\])])\x20?|\x20at\x20)[a-z0-9-]{1,63}+(?:(?:\x20?(?:\.|[\[(]dot[\])])\x20?|\x20dot\x20)[a-z0-9-]{1,63}+)++",
    "number": r"(?<![0-9])[0-9(](?:[\x20()./-]{0,2}[0-9]){6,14}+(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
}
#: Forms of ``LOOSE`` that are something else: ends of sentences; dates, plain ids, versions and amounts.
OTHER = {
    "email": r"^[^@]*[^@.]\x20?\.\x20",
    "number": r"^([0-9]+|[0-9]{4}([./-][0-9]{1,2}){2}.*|([0-9]{1,2}[./-]){2}[0-9]{2,4}|[0-9]{1,3}([.\x20][0-9]{3})+|[0-9]{1,3}(\.[0-9]{1,3}){3,}|[0-9\x20]+\.[0-9]{1,2})$",
}
CUES = ("mail", "contact", "phone", "tel", "call", "fax", "card", "visa", "ip", "host", "address", "id", "no", "ref")
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"


def bind(value, use):
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values, combine, start: int):
    """Each number combined with all before it.  An array is copied for each number added to it, so
    long ones are done in blocks of the root of their length."""
    last = lambda a: F.get(a, F.size(a) - 1)

    def scan(a):
        return F.aggregate(a, F.expr("array()").cast("array<int>"), lambda done, x: F.array_append(done, combine(F.coalesce(last(done), F.lit(start)), x)))

    def blocks(v, n):
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / n).cast("int")), lambda b: scan(F.slice(v, b * n + 1, n)))

    def joined(parts):
        return bind(scan(F.transform(parts, last)), lambda ends: F.flatten(F.transform(
            parts, lambda part, i: F.transform(part, lambda x: combine(F.coalesce(F.get(ends, i - 1), F.lit(start)), x)))))
    return bind(values, lambda v: F.when(F.size(v) > 0, bind(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda n: bind(blocks(v, n), joined)))
                .otherwise(F.expr("array()").cast("array<int>")))


def locate(text, pattern: str, kind: str):
    """The matches of ``pattern`` in ``text`` with their start and end in code points, and up to 24
    characters between them and the neighbouring matches."""
    pieces = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))

    def spans(p):
        lengths = F.transform(p["found"], lambda m, i: F.length(m) + F.length(F.get(p["gaps"], i)))
        return bind(running(lengths, lambda a, b: a + b, 0), lambda ends: F.transform(p["found"], lambda m, i: F.struct(
            F.lit(kind).alias("kind"), (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value"),
            F.right(F.get(p["gaps"], i), F.lit(24)).alias("before"), F.left(F.get(p["gaps"], i + 1), F.lit(24)).alias("after"))))
    return bind(pieces, spans)


def clear_of(spans, taken):
    """The ``spans`` that overlap none of ``taken``, found in one walk over both in order of start."""
    far = 2**31 - 1
    mark = lambda spans, is_taken: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(is_taken).alias("taken"), s.alias("span")))

    def free(a):
        reach = running(F.transform(a, lambda x: F.when(x["taken"], x["span"]["end"]).otherwise(0)), F.greatest, 0)
        ahead = F.reverse(running(F.reverse(F.transform(a, lambda x: F.when(x["taken"], x["start"]).otherwise(far))), F.least, far))
        return bind(F.struct(reach.alias("reach"), ahead.alias("ahead")), lambda r: F.transform(F.filter(
            a, lambda x, i: ~x["taken"] & (F.get(r["reach"], i) <= x["start"]) & (F.get(r["ahead"], i) >= x["span"]["end"])), lambda x: x["span"]))
    return bind(F.array_sort(F.concat(mark(spans, False), mark(taken, True))), free)


def digits(value):
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number):
    """Whether the check digit of a number is right."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(F.filter(each, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
    "card": lambda v: F.length(digits(v)).between(16, 19) & luhn(digits(v)),
    "phone": lambda v: F.length(digits(v)).between(8, 15),
}


def strict_spans(text):
    """Spans of the strict patterns, kind by kind, each in order of start."""
    none = F.expr("array()").cast(SPANS)
    sign = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    any_digit = text.rlike("[0-9][\\x20.-]?[0-9.]")

    def valid(kind):
        return F.filter(locate(text, PATTERNS[kind], kind), lambda s: VALID[kind](s["value"]))
    return F.concat(*[F.when(sign.get(kind, any_digit), valid(kind)).otherwise(none) for kind in PATTERNS])


def rewritten(span, form):
    """A strict span's value in a looser form; ``form`` (0 to 2) picks the form."""
    value = span["value"]
    address = F.when(form == 0, F.regexp_replace(F.regexp_replace(value, "@", " at "), r"\.", " dot ")).otherwise(
        F.regexp_replace(value, "@", " (at) "))
    national = F.regexp_replace(value, r"^\+(?:[0-9]{1,3}[\x20.-]+)?", "")
    phone = F.when(form == 0, national).when(form == 1, F.regexp_replace(F.regexp_replace(national, "[()]", ""), r"[\x20.]+", "-")).otherwise(
        F.regexp_replace(national, r"^\(?([0-9]{2,4})\)?[\x20.-]+", "($1) "))
    return F.when(span["kind"] == "email", address).when(span["kind"] == "phone", phone).otherwise(value)


def known_other(span):
    """Whether a loose candidate is known to be no personal data, by its form and what is beside it."""
    amount = span["before"].rlike(r"[$€£¥]\x20?$") | span["after"].rlike(r"^(%|[.,][0-9]|\x20?[$€£¥])")
    return (F.when(span["kind"] == "card", ~luhn(digits(span["value"]))).when(span["kind"] == "email", span["value"].rlike(OTHER["email"]))
            .otherwise(span["value"].rlike(OTHER["number"]) | amount))


def features(c):
    """Numbers that describe a candidate's format and the text around it."""
    value, around = F.col(f"{c}.value"), F.lower(F.concat(f"{c}.before", F.lit(" "), f"{c}.after"))
    number = digits(value)
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    out = {"length": F.length(value), "digits": F.length(number), "groups": count("[0-9]+"), "letters": count("[A-Za-z]"), "dots": count("\\."),
           "blanks": count("\\x20"), "dashes": count("-"), "brackets": count("[()]"), "sentence": count("[a-z]\\.\\x20"),
           "last_group": F.length(F.regexp_extract(value, "([0-9]*)$", 1)), "last_word": F.length(F.regexp_extract(value, "([A-Za-z]*)$", 1)),
           "check_digit": F.when(F.length(number) >= 16, luhn(number)).otherwise(False),
           "letter_before": F.col(f"{c}.before").rlike("[A-Za-z]$"), "letter_after": F.col(f"{c}.after").rlike("^[A-Za-z]"),
           "line_start": F.col(f"{c}.before").rlike("(^|\n)$")}
    out |= {f"cue_{w}": F.contains(around, F.lit(w)) for w in CUES}
    return {k: v.cast("double") for k, v in out.items()}


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.95) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, value; code points, end exclusive) of each row.

    Kinds ``email``, ``ip``, ``card`` and ``phone`` are strictly valid; ``likely`` spans are other
    candidates that the trees accept, none overlapping a strict one.  The trees learn from every example
    of personal data and of other things in three quarters of the rows, if there are both; examples with equal features
    are one with their number as weight.  The threshold is the lowest that keeps ``precision`` on all
    examples of the other rows.  A null text counts as empty; each row gets its own result even if ids repeat."""
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("strict", strict_spans(F.col("text")))
    loose = F.when(F.col("text").rlike("@|[0-9]|(?i)[\\x20\\[(]at[\\x20\\])]"), clear_of(F.concat(*[locate(F.col("text"), p, k) for k, p in LOOSE.items()]), F.col("strict")))
    rows = cut_lineage(rows.withColumn("loose", loose).drop("text").withColumn("row_id", F.monotonically_increasing_id()))
    plain = lambda spans: F.transform(spans, lambda s: s.dropFields("before", "after"))
    result = rows.select("row_id", "doc_id", plain(F.col("strict")).alias("strict"))

    form = F.pmod(F.xxhash64("row_id", "c.start", "c.kind"), F.lit(1_000_000)) % 3
    strict = rows.select("row_id", F.explode(F.filter("strict", lambda s: s["kind"] != "ip")).alias("c"))
    candidates = rows.select("row_id", F.explode("loose").alias("c")).withColumn("other", known_other(F.col("c")))
    examples = (strict.withColumn("c", F.col("c").withField("value", rewritten(F.col("c"), form))).withColumn("label", F.lit(1.0))
                .unionByName(candidates.filter("other").drop("other").withColumn("label", F.lit(0.0))))
    names = list(features("c"))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform
    held = (F.pmod(F.xxhash64("row_id"), F.lit(4)) == 0).alias("held")
    counted = cut_lineage(vectors(examples.select("label", held, *[v.alias(k) for k, v in features("c").items()]).groupBy("label", "held", *names).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))).drop(*names))
    kinds = {r["label"]: r["count"] for r in counted.filter("not held").groupBy("label").count().collect()}
    if len(kinds) < 2:
        return result.select("doc_id", F.col("strict").alias("spans"))

    # the learner places up to ``maxBins`` bins by that number's square of examples: so by all
    bins = max(32, math.isqrt(sum(kinds.values())) + 1)
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=7, maxBins=bins, weightCol="weight").fit(counted.filter("not held"))
    scored = lambda df: model.transform(df).withColumn("score", F.round(vector_to_array("probability")[1], 2))
    steps = scored(counted.filter("held")).groupBy("score").agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).orderBy(F.desc("score")).collect()
    threshold, right, all_ = 2.0, 0.0, 0
    for score, good, n in steps:  # up to 101 steps
        right, all_ = right + good, all_ + n
        threshold = score if right >= precision * all_ else threshold
    likely = (scored(vectors(candidates.filter("not other").withColumns(features("c")))).filter(F.col("score") >= threshold)
              .groupBy("row_id").agg(F.sort_array(F.collect_set(F.struct(
                  F.lit("likely").alias("kind"), F.col("c.start"), F.col("c.end"), F.col("c.value")))).alias("likely")))
    return result.join(likely, "row_id", "left").select("doc_id", F.when(F.col("likely").isNull(), F.col("strict")).otherwise(
        F.concat("strict", "likely")).alias("spans"))
