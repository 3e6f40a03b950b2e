"""Personal data found by formats and by bootstrapped contexts.

Fixed formats find e-mail addresses, IP addresses, payment cards and phone
numbers. These seeds then teach lexical patterns: the one or two words before an
identifier. Patterns and identifier values form a graph that is scored in turns:
a pattern is trusted when nearly all values seen after it are known to be of one
kind, and an unseen value is accepted when trusted patterns introduce it. Accepted
values are marked wherever they occur, also where their format matches no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.common import let, stored

KINDS = ["email", "ip", "card", "phone"]

#: Formats by kind. Possessive quantifiers and the checks for a fresh start keep the time
#: linear in the text; they find the same matches as the plain expressions.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a kind cannot occur.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Identifier-like tokens: up to four letters, then digits in groups.
TOKEN = r"(?<![0-9A-Za-z])[A-Za-z]{0,4}-?[0-9](?:[ .()/-]{0,2}[0-9]){5,}+[0-9A-Za-z]*+"
#: Digits that a token of a kind may have.
DIGITS = {"card": (12, 19), "phone": (7, 15)}
_DOT = r"\s?(?:[(\[{<]\s?(?:dot|\.)\s?[)\]}>]|(?<=\s)dot(?=\s))\s?"
_LABEL = "[a-z0-9-]++"
_MORE = rf"(?:(?:\.|{_DOT}){_LABEL})*+"
#: Other ways to write addresses: 'name (at) host dot org' or a host without a dot; IPv6, and IPv4 with its dots spelled.
WRITTEN = {
    "email": rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:(?:@|\s?[(\[{{<]\s?at\s?[)\]}}>]\s?){_LABEL}{_MORE}|\sat\s{_LABEL}(?:\.{_LABEL})*+{_DOT}{_LABEL}{_MORE})",
    "ip": rf"(?i)(?<![0-9a-z:.])(?:(?:[0-9a-f]{{1,4}}:){{7}}[0-9a-f]{{1,4}}|(?=[0-9a-f:]{{0,37}}::)(?:[0-9a-f]{{0,4}}:){{2,7}}[0-9a-f]{{0,4}}|[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}})(?![0-9a-z:])",
}
#: What a text must hold for these to occur.
WRITTEN_NEEDS = {"email": r"(?i)@|[(\[{<]\s?at\s?[)\]}>]|\sat\s[a-z0-9.-]++\s?[(\[{<\s]", "ip": r"(?i)::|(?:[0-9a-f]:[0-9a-f]{1,4}){2}|[0-9]\s?[(\[{<\s]\s?(?:dot|\.)"}

_FOUND = "array<struct<start:int,end:int,value:string,left:string>>"


def _last_words(gap: Column) -> Column:
    """An end of the gap that holds its last two words whole; the last 60 characters mostly do."""
    near = F.right(gap, F.lit(60))
    return F.when((F.length(gap) <= 60) | near.rlike(r"[^\p{L}]\p{L}+[^\p{L}]+\p{L}"), near).otherwise(
        F.regexp_extract(gap, r"(?:(?<!\p{L})\p{L}++|^)[^\p{L}]*+\p{L}++[^\p{L}]*+$", 0))


def _find(text: Column, pattern: str) -> Column:
    """Matches with code-point positions and an end of the text before them that holds two words."""
    def place(gaps: Column, hits: Column) -> Column:
        zero = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("out"))

        def add(a: Column, x: Column) -> Column:
            start = a["at"] + F.length(x["gap"])
            end = start + F.length(x["hit"])
            span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("value"), _last_words(x["gap"]).alias("left"))
            return F.struct(end.alias("at"), F.concat(a["out"], F.array(span)).alias("out"))

        pairs = F.transform(hits, lambda h, i: F.struct(F.get(gaps, i).alias("gap"), h.alias("hit")))
        return F.aggregate(pairs, zero, add, lambda a: a["out"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) == 0, F.array().cast(_FOUND)).otherwise(let(F.split(text, pattern, -1), lambda gaps: place(gaps, hits))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a digit string holds: every second digit from the right is doubled."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(d.cast("int") * (1 + i % 2), lambda v: F.when(v > 9, v - 9).otherwise(v)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return let(_digits(value), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def seeds(text: Column) -> Column:
    """All format matches as structs of start, kind (its place in KINDS), end, value and left context, in that order."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,left:string>>")

    def of(n: int, kind: str) -> Column:
        hits = F.transform(F.filter(_find(text, FORMATS[kind]), lambda x: _valid(kind, x["value"])), lambda x: F.struct(
            x["start"].alias("start"), F.lit(n).alias("kind"), x["end"].alias("end"), x["value"].alias("value"), x["left"].alias("left")))
        return F.when(F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]"), hits).otherwise(none)

    return F.when(text.rlike("[0-9@]"), F.sort_array(F.concat(*[of(n, k) for n, k in enumerate(KINDS)]))).otherwise(none)


def _value(x: Column) -> Column:
    return F.lower(F.regexp_replace(x["value"], r"[^0-9A-Za-z@]", ""))


def _patterns(x: Column) -> Column:
    """The last word before a value, and the last two."""
    return let(F.regexp_extract_all(F.lower(x["left"]), F.lit(r"\p{L}+"), F.lit(0)), lambda w: F.when(
        F.size(w) > 1, F.array(F.array_join(F.slice(w, -1, 1), " "), F.array_join(F.slice(w, -2, 2), " "))).otherwise(w))


def _written(text: Column, seeds: Column) -> Column:
    """Addresses in other forms, outside ``seeds``; ``form`` is the kind that each may be."""
    def of(kind: str) -> Column:
        free = F.filter(_find(text, WRITTEN[kind]), lambda x: ~F.exists(seeds, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))
        return F.when(text.rlike(WRITTEN_NEEDS[kind]), F.transform(free, lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.lower(F.regexp_replace(x["value"], r"\s+", " ")).alias("value"),
            _patterns(x).alias("patterns"), F.lit(KINDS.index(kind)).alias("form")))).otherwise(F.array())

    return F.concat(*map(of, WRITTEN))


def learn(mentions: DataFrame, support: int = 5, trust: float = 0.8) -> DataFrame:
    """Values that trusted patterns reveal, as ``value`` and ``kind``.

    ``mentions`` has ``value``, ``kind`` (NULL where no format matched), ``form``
    (the only kind that the value may be, NULL for digits) and ``pattern``. Copies of a text add nothing: only distinct values count. A
    pattern needs ``support`` known values of one kind, and its confidence is
    their share, where values of unknown kind count half and one more counts
    against it. Each turn treats the values accepted before as known; the last one
    accepts no new value.
    """
    links = stored(mentions.groupBy("pattern", "value").agg(F.max("kind").alias("kind"), F.max("form").alias("form")), "pattern-links")
    known = links.where("kind IS NOT NULL").groupBy("value").agg(F.max("kind").alias("known"))
    while True:
        labelled = links.select("pattern", "value", "form").join(known, "value", "left")
        counts = [F.count_if(F.col("known") == n).alias(f"k{n}") for n in range(len(KINDS))]
        best = F.array_max(F.array(*[F.struct(F.col(f"k{n}").alias("n"), F.lit(n).alias("kind")) for n in range(len(KINDS))]))
        scored = labelled.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"), *counts).withColumn("best", best)
        unknown = F.col("values") - sum(F.col(f"k{n}") for n in range(len(KINDS)))
        others = F.col("values") - unknown - F.col("best.n")
        scored = scored.select("pattern", "best.kind", (F.col("best.n") / (F.col("best.n") + others + unknown / 2 + 1)).alias("confidence"), "best.n")
        trusted = scored.where((F.col("n") >= support) & (F.col("confidence") >= trust)).select("pattern", F.col("kind").alias("meant"), "confidence")
        digits = F.length(_digits(F.col("value")))
        shaped = F.coalesce(F.col("form") == F.col("meant"), F.lit(False))
        for kind, (low, high) in DIGITS.items():
            shaped = shaped | (F.col("form").isNull() & (F.col("meant") == KINDS.index(kind)) & digits.between(low, high))
        found = stored(
            labelled.where("known IS NULL").join(trusted, "pattern").where(shaped)
            .groupBy("value", "meant").agg((1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))).alias("score"))
            .where(F.col("score") >= trust).groupBy("value").agg(F.max_by("meant", F.struct("score", "meant")).alias("known")), "new-values")
        if found.isEmpty():
            return known.select("value", F.col("known").alias("kind"))
        known = stored(known.unionByName(found), "known-values")


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc`` (a struct of the ``keep`` columns), ``seeds`` (format matches)
    and ``found`` (values known from contexts or other texts, never overlapping a
    seed), both arrays of structs with ``start``, ``kind`` and ``end`` in code
    points, end exclusive, one row per input row. NULL texts count as empty.
    """
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def short(x: Column) -> Column:
        return F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"), _value(x).alias("value"), _patterns(x).alias("patterns"))

    tokens = F.when(t.rlike("[0-9]"), F.transform(_find(t, TOKEN), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), _value(x).alias("value"), _patterns(x).alias("patterns"), F.lit(None).cast("int").alias("form")))).otherwise(F.array())
    rows = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{key}`").alias("key"), F.xxhash64(t).alias("text_hash"),
        let(seeds(t), lambda s: F.struct(F.transform(s, short).alias("seeds"), F.concat(tokens, _written(t, s)).alias("tokens"))).alias("both"),
    ).select("doc", "key", "text_hash", "both.*"), "personal-data")
    mentions = rows.select(F.explode("seeds").alias("x")).select("x.value", "x.kind", F.lit(None).cast("int").alias("form"), F.explode("x.patterns").alias("pattern")).unionByName(
        rows.select(F.explode("tokens").alias("x")).select("x.value", F.lit(None).cast("int").alias("kind"), "x.form", F.explode("x.patterns").alias("pattern")))
    known = learn(mentions).withColumnRenamed("value", "known_value")
    seen = rows.where(F.size("tokens") > 0).select("key", "text_hash", "seeds", F.explode("tokens").alias("x")).where(
        ~F.exists("seeds", lambda s: (s["start"] < F.col("x.end")) & (F.col("x.start") < s["end"])))
    more = seen.select("key", "text_hash", "x").distinct().join(known, F.col("x.value") == F.col("known_value")).groupBy(
        F.col("key").alias("of"), F.col("text_hash").alias("of_text")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("x.start").alias("start"), F.col("kind"), F.col("x.end").alias("end")))).alias("found"))
    spans = F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return rows.join(more, F.col("key").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left").select(
        "doc", spans.alias("seeds"), F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("found"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one.

    ``spans`` must be sorted by start.
    """
    name = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def add(a: Column, s: Column) -> Column:
        part = F.array(F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.get(name, s["kind"]))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] >= a["at"], F.concat(a["out"], part)).otherwise(a["out"]).alias("out"))

    done = F.aggregate(spans, zero, add, lambda a: F.concat(F.array_join(a["out"], ""), F.substr(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
