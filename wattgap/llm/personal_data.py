"""Find and redact personal data: exact patterns, and candidates judged by boosted trees."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgap.llm.tables import stored
from wattgap.llm.words import bind

KINDS = ("email", "ip", "card", "phone")
#: What is always personal data if it passes the check of its kind. Possessive
#: quantifiers and the look-behind only save time: a run is never tried twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of candidates. They overlap, and find much that isn't personal.
CANDIDATES = {
    "email": [r"(?<![^\s,;:<>()\"'])[^\s@,;:<>()\"']++@[^\s@,;:<>()\"']++"],
    "ip": [r"(?<![0-9])[0-9]{1,3}+(?:\.[0-9]{1,3}+){2,4}+"],
    "card": [r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{3,4}){3}+", r"(?<![0-9])[0-9]{12,}+"],
    # Usual national formats, any groups of digits, and bare digits.
    "phone": [
        r"(?<![0-9])(?:(?:1[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}|0[1-9](?:[\x20.-]?[0-9]{2}){4})(?![0-9])",
        r"(?<![0-9])(?:(?:\(0[0-9]{1,4}\)|0[0-9]{1,4})[\x20/-](?:[0-9]{5,8}|[0-9]{3,4}[\x20-][0-9]{3,4})|[679][0-9]{2}(?:\x20[0-9]{3}){2}|[679][0-9]{1,2}(?:\x20[0-9]{2,3}){3})(?![0-9])",
        r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20./-]?+[0-9]{1,8}(?:[\x20./-][0-9]{2,5}){0,5}(?![0-9]|[.,/-][0-9])",
        r"(?<![0-9])[0-9]{7,}+",
    ],
}
FEATURES = ("digits", "chars", "groups", "dots", "blanks", "dashes", "brackets", "glued", "named", "luhn", "first", "last", "lead", "dated", "priced", *KINDS)
#: Words that announce personal data, looked for in so many characters before a candidate.
NAMED = r"(?i)(tel|phone|fax|call|mobil|handy|card|visa|carte|karte|tarjeta|mail|\bip\b|host|contact)"
BEFORE = 24
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}[\x20./-](?:[01]?[0-9][\x20./-][0-3]?[0-9]|(?:19|20)[0-9]{2})|[0-3]?[0-9][\x20./-][0-3]?[0-9][\x20./-](?:19|20)[0-9]{2})(?![0-9])"
#: How phone numbers are written without a country code, and how other numbers are; d is any digit.
PHONE_FORMATS = (
    "(ddd) ddd-dddd", "(ddd)ddd-dddd", "ddd-ddd-dddd", "ddd.ddd.dddd", "ddd ddd dddd", "1-ddd-ddd-dddd", "1 (ddd) ddd-dddd",
    "06 dd dd dd dd", "01.dd.dd.dd.dd", "02-dd-dd-dd-dd", "07dddddddd", "030 ddddddd", "089/ddddddd", "040-dddddd", "(030) dddd-ddd",
    "(020) dddd dddd", "020 dddd dddd", "0151 dddddddd", "07ddd dddddd", "6dd ddd ddd", "6dd dd dd dd", "9d ddd dd dd", "tel. dddddddddd",
    "phone dddddddd", "0033 6 dd dd dd dd", "0049 30 ddddddd",
)
OTHER_FORMATS = (
    "20dd-0d-1d", "19dd/1d/0d", "1d.0d.20dd", "0d/1d/19dd", "20dd-0d-1d 1d:dd", "19dd-20dd", "20dd 20dd", "1d 345 ddd", "d ddd ddd", "dd ddd ddd",
    "ddd ddd ddd EUR", "$ddd.dd", "dd.ddd.ddd", "ddd.ddd,dd", "ddd ddd,dd", "dddddddd", "ddddddddd", "dddddddddd", "dddddddddddd",
    "ddd-ddddddd-ddddddd", "dddd-dddd", "ddddd-dddd", "dddddd-dd", "978-3-dd-dddddd-d", "dd-dddddd", "ddd ddd", "dd dd dd", "dddd dddd dddd dddd",
    "3.dd.dd", "ddd/dddd", "dddd/20dd",
)
#: Sentences made for every format.
MADE = 60
#: All candidates of the texts weigh at most as much as so many made ones, or these would count for nothing in a large corpus.
TEXTS_WEIGH = 20_000
#: The share of candidates that sets the threshold.
HELD_OUT = 0.25
#: The least precision on held-out candidates that a threshold must reach.
PRECISION = 0.98
SPAN = "struct<start:bigint,end:bigint,match:string>"


def located(text: Column, pattern: str) -> Column:
    """Every match of a pattern as (start, end, match), counted in characters."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.when(pair["match"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))
        )

    return F.when(text.rlike(pattern), F.aggregate(pairs, nothing, add)["found"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _checked(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is personal data."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))
    if kind == "card":
        return bind(_digits(match), lambda d: F.when(F.length(d).between(16, 19), _passes_luhn(d)).otherwise(F.lit(False)))
    return F.length(_digits(match)).between(8, 15) if kind == "phone" else F.lit(True)


def _with_kind(spans: Column, kind: str) -> Column:
    fields = lambda s: [x for name in ("start", "end", "match") for x in (F.lit(name), s[name])]
    return F.transform(spans, lambda s: F.named_struct(F.lit("kind"), F.lit(KINDS.index(kind)), *fields(s)))


def base_spans(text: Column) -> Column:
    """What the patterns find, by kind and then by place: (kind, start, end, match)."""
    confirmed = lambda kind: F.filter(located(text, PATTERNS[kind]), lambda s: _checked(kind, s["match"]))
    return F.concat(*[_with_kind(confirmed(kind), kind) for kind in KINDS])


def candidate_spans(text: Column) -> Column:
    """What the generators propose, overlaps included."""
    return F.array_distinct(F.concat(*[_with_kind(located(text, p), k) for k, ps in CANDIDATES.items() for p in ps]))


def _features(text: Column, span: Column) -> list[Column]:
    """The format of a candidate and what stands around it, in the order of ``FEATURES``."""
    match = span["match"]
    count = lambda wanted: F.length(F.regexp_replace(match, f"[^{wanted}]", ""))
    before = F.substring(text, F.greatest(span["start"] + 1 - BEFORE, F.lit(1)).cast("int"), F.least(span["start"], F.lit(BEFORE)).cast("int"))
    after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(4))
    return [
        count("0-9"), F.length(match), F.size(F.split(match, "[^0-9A-Za-z]+")), count("."), count(r"\x20"), count("-"), count("()"),
        (before.rlike("[0-9A-Za-z.-]$") | after.rlike("^[0-9A-Za-z]")).cast("int"), before.rlike(NAMED).cast("int"),
        bind(_digits(match), lambda d: F.when(F.length(d).between(12, 19), _passes_luhn(d)).otherwise(F.lit(False))).cast("int"),
        F.length(F.regexp_extract(match, "[0-9]+", 0)), F.length(F.regexp_extract(match, "[0-9]+$", 0)),
        F.coalesce(F.regexp_extract(match, "[0-9]", 0).try_cast("int"), F.lit(-1)), match.rlike(DATE).cast("int"),
        (before.rlike(r"[€$£#]\x20?$") | after.rlike(r"^\x20?(?:[€$£%]|EUR|USD|GBP|CHF)")).cast("int"),
        *[(span["kind"] == i).cast("int") for i in range(len(KINDS))],
    ]


def _written(form: str, digits: Column) -> Column:
    """A number in a format, filled with digits in their order."""
    parts, at = [], 1
    for part in re.findall("d+(?![a-z])|[^d]+|d", form):
        parts.append(F.substring(digits, at, len(part)) if set(part) == {"d"} else F.lit(part))
        at += len(part)
    return F.concat(*parts)


def made_candidates(spark: SparkSession) -> DataFrame:
    """Candidates in made sentences, each with one number: (text, span, label).

    Tables seldom tell which numbers without a country code are phone numbers,
    so the formats do. A phone number with more digits after it is no find; a
    part of one is left out, as it looks like a whole number and gives way to it.
    """
    digits = F.translate(F.sha2(F.concat_ws("-", "id", F.lit("digits")), 256), "abcdef", "274839")
    number = lambda form, label: F.struct(_written(form, digits).alias("number"), F.lit(label).alias("label"))
    numbers = F.array(*[number(f, 1.0) for f in PHONE_FORMATS], *[number(f, 0.0) for f in OTHER_FORMATS])
    told = spark.range(MADE).select("id", F.explode(numbers).alias("made"))
    start = F.get(F.array(*map(F.lit, ("", "They wrote ", "we saw it, ", "Lyon: ", "in all (", "one\n"))), F.pmod(F.xxhash64("id", "made.number"), F.lit(6)).cast("int"))
    end = F.get(F.array(*map(F.lit, ("", " and more", ".", ", then", " 12 times"))), F.pmod(F.xxhash64("made.number", "id"), F.lit(5)).cast("int"))
    text = told.select("made", F.concat(start, "made.number", end).alias("text"))
    number = F.regexp_replace("made.number", "^[a-z. ]+", "")
    whole = (F.col("span.match") == number) & (F.col("span.kind") == KINDS.index("phone"))
    part = (F.col("made.label") == 1) & ~whole & F.contains(number, F.col("span.match"))
    return text.select("made", "text", F.explode(candidate_spans(F.col("text"))).alias("span")).where(~part).select(
        "text", "span", F.when(whole, F.col("made.label")).otherwise(0.0).alias("label")
    )


def _tree(lines: list[str], features: Column) -> Column:
    """The value of a printed decision tree, as nested conditions; takes its lines off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.search(r"feature (\d+) <= ([-\d.Ee]+)", line).groups()
    low = _tree(lines, features)
    lines.pop(0)  # the line of "Else"
    return F.when(F.get(features, F.lit(int(feature))) <= float(limit), low).otherwise(_tree(lines, features))


def _counted(candidates: DataFrame) -> DataFrame:
    """How many candidates, ``n``, have the same features, label and use: trees can't tell them apart."""
    held = (F.pmod(F.col("order"), F.lit(1000)) < HELD_OUT * 1000).alias("held")
    return candidates.groupBy("label", "exact", held, *FEATURES).agg(F.count("*").alias("n"))


def labelled_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All candidates of the texts that have a label, counted by their features.

    Those that the exact patterns confirm are personal data. Those that no
    confirmed span touches and that can't be personal data are not. Others,
    such as a number as long as a phone number, have no label and are left out.
    """
    rows = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    spans = rows.select("text", base_spans(F.col("text")).alias("base"), F.explode(candidate_spans(F.col("text"))).alias("span"))
    same = F.exists("base", lambda b: (b["kind"] == F.col("span.kind")) & (b["start"] == F.col("span.start")) & (b["end"] == F.col("span.end")))
    touches = F.exists("base", lambda b: (b["start"] < F.col("span.end")) & (F.col("span.start") < b["end"]))
    open_ = ((F.col("phone") == 1) & F.col("digits").between(7, 15) & (F.col("glued") == 0)) | ((F.col("card") == 1) & (F.col("luhn") == 1))
    labelled = spans.select(same.cast("double").alias("label"), touches.alias("touches"), same.alias("exact"), *_described())
    return _counted(labelled.where(F.col("exact") | ~(F.col("touches") | open_)))


def _described() -> list[Column]:
    """The features of the candidate ``span`` of ``text``, and a hash that decides its use."""
    features = [x.cast("double").alias(name) for name, x in zip(FEATURES, _features(F.col("text"), F.col("span")))]
    return [F.xxhash64("text", "span.start", "span.kind", "span.end").alias("order"), *features]


def learn_candidates(docs: DataFrame, text_col: str = "text") -> tuple[str, float] | None:
    """Boosted trees that tell personal data from other candidates, and the threshold for their score.

    They learn from ``made_candidates``, which show phone numbers in national
    formats beside dates, amounts and order numbers, and from all
    ``labelled_candidates`` of the texts. The threshold is the lowest at which
    ``PRECISION`` of the held-out candidates beyond the exact patterns are
    right. None if nothing reaches it.
    """
    found = stored(labelled_candidates(docs, text_col), "candidates")
    share = min(1.0, TEXTS_WEIGH / max(1, found.agg(F.sum("n")).first()[0] or 0))
    made = _counted(made_candidates(docs.sparkSession).select("label", F.lit(False).alias("exact"), *_described()))
    weighed = found.withColumn("weight", F.col("n") * share).unionByName(made.withColumn("weight", F.col("n") * 1.0))
    known = stored(weighed.repartition(8, *FEATURES).sortWithinPartitions(*weighed.columns), "weighed-candidates")
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.4, seed=7, maxBins=64, weightCol="weight").fit(known.where("not held")).toDebugString
    judged = known.where("held and not exact").groupBy(_score(trees, F.array(*FEATURES)).alias("score")).agg(
        F.sum(F.col("weight") * F.col("label")).alias("right"), F.sum("weight").alias("all")
    )
    right, total, threshold = 0.0, 0.0, None
    for row in judged.orderBy(F.desc("score")).collect():
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            threshold = row["score"]
    return None if threshold is None else (trees, threshold - 1e-9)


def _score(trees: str, features: Column) -> Column:
    weights = [float(w) for w in re.findall(r"\(weight ([-\d.Ee]+)\)", trees)]
    parts = re.split(r"\n\s*Tree \d+ \(weight [-\d.Ee]+\):\n", trees)[1:]
    return sum((w * _tree([x for x in p.split("\n") if x.strip()], features) for w, p in zip(weights, parts)), F.lit(0.0))


def personal_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to ``docs`` the personal data in each text: ``base_spans`` and ``spans``.

    Both are arrays of (kind, start, end, match), ``kind`` being a place in
    ``KINDS``, ordered by kind and start; places count characters and ``end`` is
    exclusive. ``spans`` also has candidates that the boosted trees select and
    that touch no base span (a phone number may contain an IP address), none
    of them inside another. Null and empty texts have none. Columns of
    ``docs`` with these names are replaced.
    """
    model = learn_candidates(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    touched = text.rlike("[0-9@]")
    kind = "array<struct<kind:int,start:bigint,end:bigint,match:string>>"
    nothing = F.array().cast(kind)
    found = docs.withColumn("base_spans", F.when(touched, base_spans(text)).otherwise(nothing))
    if model is None:
        return found.withColumn("spans", F.col("base_spans"))
    chosen = lambda s: bind(F.array(*_features(text, s)), lambda f: _score(model[0], f)) >= model[1]
    # Four of the five pairs of 01.42.68.53.00 pass for an IP address; the whole number still counts.
    longer = lambda s, b: (s["kind"] == KINDS.index("phone")) & (b["kind"] == KINDS.index("ip")) & inside(b, s)
    free = lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]) & ~longer(s, b))
    inside = lambda s, t: (t["start"] <= s["start"]) & (s["end"] <= t["end"]) & (t["end"] - t["start"] > s["end"] - s["start"])
    whole = lambda all_: F.filter(all_, lambda s: ~F.exists(all_, lambda t: inside(s, t)))
    added = F.when(touched, bind(F.filter(candidate_spans(text), lambda s: free(s) & chosen(s)), whole)).otherwise(nothing)
    return found.withColumn("_added", added).withColumn("spans", F.sort_array(F.concat("base_spans", "_added"))).drop("_added")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by the name of its kind; of overlapping spans the first names it."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(gap, F.get(names, s["kind"])))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    whole = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, bind(F.aggregate(ordered, nothing, add), whole)).otherwise(text)
