"""Personal data in texts: known formats, and identifiers that stand where known ones do.

Known formats seed a bootstrap. The two words before a seed are a lexical
pattern. Patterns and the identifiers seen after them form a graph: a pattern is
as sure as the identifiers it precedes, an identifier as sure as its patterns.
After a few rounds, sure patterns mark identifiers of unknown format, also those
written in several words, such as local telephone numbers and spelled addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.frames import computed, free_name, load, written
from tablekit.operators.joins import bounded_broadcast

KINDS = ("email", "ip", "card", "phone")

# Each pattern finds the same matches as its plain form, but in linear time and
# without recursion on long runs: repetitions keep what they took, and a run is
# tried from its start only. The plain forms are
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([ -]?[0-9])+, 16 to 19 digits
#   phone  \+[0-9][ ().0-9-]+[0-9]
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A word of letters, digits and joining marks with five digits or more.
IDENTIFIER = r"(?<![^\s(\"'])(?=(?:[A-Za-z/._-]{0,12}[0-9]){5})[A-Za-z0-9][A-Za-z0-9/._-]*+"

# Identifiers in several words: account numbers in groups of four, digits in
# groups with five digits or more, and addresses whose "@" or dots may be spelled.
_NAME = r"[\p{L}\p{N}_%+-]++"
_AT = r"(?: ?@ ?| (?i:at|arroba|arobase|ät) | ?[\[({<] ?(?i:at|arroba|arobase|ät|@) ?[\])}>] ?)"
_DOT = r"(?:\.| (?i:dot|punkt|punto|point) | ?[\[({<] ?(?i:dot|punkt|punto|point|\.) ?[\])}>] ?)"
SPACED = "|".join((
    r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}(?![\p{L}\p{N}])){2,7}+(?: [0-9][A-Z0-9]{0,2}(?![\p{L}\p{N}]))?+",
    r"(?<![^\s(\"'])(?=(?:[ ()/.-]{0,4}[0-9]){5})\(?[0-9]++(?:(?:\)? ?[(/-] ?|\) ?|[ .])[0-9]++){1,20}+",
    rf"(?<![\p{{L}}\p{{N}}_%+.-]){_NAME}(?:{_DOT}{_NAME}){{0,5}}+{_AT}{_NAME}(?:{_DOT}{_NAME}){{1,5}}+(?!{_AT})",
))

ROUNDS = 3
# Identifiers of a known kind that a pattern must precede, and how sure it must be.
LEAST_SEEDS, LEAST_CONFIDENCE = 3, 0.6

# Characters before an identifier that are searched for the two words of its pattern.
CONTEXT_CHARS = 128

FOUND = "array<struct<start:bigint,end:bigint,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their places in code points, end exclusive.

    Places follow from the lengths of the matches and of the text between them.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    none = F.lit(None).cast(FOUND)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(FOUND).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(between, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    found = F.aggregate(pairs, start, add, lambda state: state["found"])
    return F.coalesce(F.when(text.rlike(pattern), found).otherwise(none), F.array().cast(FOUND))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value``, 19 at most, pass the Luhn check."""
    reverse = F.rpad(F.reverse(digits(value)), 19, "0")
    plain = [F.substring(reverse, i, 1).cast("int") for i in range(1, 20, 2)]
    doubled = [F.translate(F.substring(reverse, i, 1), "0123456789", "0246813579").cast("int") for i in range(2, 20, 2)]
    return sum(plain[1:] + doubled, plain[0]) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return passes_luhn(value)
    return F.length(digits(value)).between(8, 15) if kind == "phone" else F.lit(True)


def known_spans(text: Column) -> Column:
    """Personal data of the known kinds, by kind as listed, then by start."""
    labelled = lambda kind: F.transform(
        F.filter(matches(text, FORMATS[kind]), lambda s: valid(kind, s["value"])),
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")),
    )
    return F.concat(*map(labelled, KINDS))


def words_before(text: Column, start: Column) -> Column:
    """The two words before a place, in lower case; empty if there are not two within ``CONTEXT_CHARS``."""
    first = F.greatest(start - (CONTEXT_CHARS - 1), F.lit(1)).cast("int")
    before = F.substring(text, first, F.least(start, F.lit(CONTEXT_CHARS)).cast("int"))
    return F.lower(F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*[(\"']?$", 1))


def mentions(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns, ``known`` spans, identifiers with the words before, and a key of the text.

    ``unknown`` identifiers are single words, ``spaced`` ones have several. Only
    texts with an identifier of any sort have a key.
    """
    texts = docs.select(*kept, F.coalesce(F.col("text"), F.lit("")).alias("_text"))
    spans = computed(texts, "known", known_spans(F.col("_text")))
    spans = computed(spans, "unknown", matches(F.col("_text"), IDENTIFIER))
    spans = computed(spans, "spaced", matches(F.col("_text"), SPACED))
    free = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    spans = computed(spans, "unknown", F.filter("unknown", free))
    spans = computed(spans, "spaced", F.filter("spaced", free))
    with_words = lambda column: F.transform(
        column, lambda s: s.withField("words", words_before(F.col("_text"), s["start"]))
    )
    any_found = (F.size("known") > 0) | (F.size("unknown") > 0) | (F.size("spaced") > 0)
    return spans.select(
        *kept,
        F.when(any_found, F.md5("_text")).alias("text_key"),
        with_words("known").alias("known"),
        with_words("unknown").alias("unknown"),
        with_words("spaced").alias("spaced"),
    )


def sure_patterns(found: DataFrame) -> DataFrame:
    """``words`` and ``kind`` of the patterns that stand before personal data."""
    each = lambda column, kind: found.select(F.explode(column).alias("s")).select("s.words", "s.value", kind.alias("kind"))
    seen = each("known", F.col("s.kind")).union(each("unknown", F.lit(None).cast("string"))).where("words != ''")
    links = written(seen.groupBy("words", "value").agg(F.max("kind").alias("kind")), "links")
    seeds = links.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    total = links.groupBy("words").agg(F.count("*").alias("total"))
    scores = seeds
    for turn in range(ROUNDS):
        strength = links.select("words", "value").join(scores, "value").groupBy("words", "kind").agg(
            F.sum("score").alias("strength"), F.count("*").alias("support")
        )
        patterns = strength.where(F.col("support") >= LEAST_SEEDS).join(total, "words").select(
            "words", "kind", (F.col("strength") / (F.col("total") + 1)).alias("confidence")
        )
        patterns = written(patterns.where(F.col("confidence") >= LEAST_CONFIDENCE / 2), "patterns")
        if turn < ROUNDS - 1:
            doubt = F.sum(F.log1p(-F.col("confidence")))
            new = links.where("kind is null").select("words", "value").join(patterns, "words")
            scores = seeds.union(new.groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("score")))
    return patterns.where(F.col("confidence") >= LEAST_CONFIDENCE).select("words", "kind")


def discovered_spans(found: DataFrame) -> DataFrame:
    """``text_key`` and ``more``: spans of unknown formats that sure patterns mark, as ``<kind>_like``.

    Spaced identifiers are marked, but have no say in which patterns are sure:
    many other things are written as groups of digits. Of spans within each
    other the longest stays.
    """
    unknown = found.select("text_key", F.explode(F.concat("unknown", "spaced")).alias("s")).where("s.words != ''")
    spans = unknown.select("text_key", "s.words", "s.start", "s.end").distinct().join(sure_patterns(found), "words")
    spans = spans.groupBy("text_key", "start", "end").agg(F.min("kind").alias("kind"))
    before = Window.partitionBy("text_key").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("reached", F.max("end").over(before)).where("reached is null or end > reached")
    span = F.struct(F.concat("kind", F.lit("_like")).alias("kind"), "start", "end")
    return spans.groupBy("text_key").agg(F.array_sort(F.collect_list(span)).alias("more"))


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets.

    ``n_chars``, if there, becomes the new length. Other columns stay, and a
    null text stays null. Discovered spans are few; they come from a table that
    is sent to the documents if it is small and joined by shuffle if not.
    """
    key, more, spans = (free_name(docs, name) for name in ("text_key", "more", "spans"))
    found = written(mentions(docs).where("text_key is not null"), "mentions")
    extra = discovered_spans(found).select(F.col("text_key").alias(key), F.col("more").alias(more))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    joined = docs.withColumn(key, F.md5("text")).join(bounded_broadcast(extra), key, "left")
    joined = computed(joined, spans, plain(known_spans(F.col("text"))))
    both = F.when(F.col(more).isNull(), F.col(spans)).otherwise(F.concat(F.col(spans), plain(F.col(more))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        upto = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        added = F.concat(state["out"], upto, F.lit("["), span["kind"], F.lit("]"))
        new = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(new, added).otherwise(state["out"]).alias("out")
        )

    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.length("text")))
    clean = joined.withColumn("text", F.aggregate(F.array_sort(both), start, cut, rest))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = written(mentions(load(spark, data_dir, "documents"), "doc_id"), "mentions")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    known = span_list(F.col("known"))
    # Most texts hold no identifier and have no key: they need no join.
    keyed = found.where("text_key is not null")
    more = keyed.join(discovered_spans(keyed), "text_key", "left")
    rest = found.where("text_key is null").withColumn("more", F.lit(None).cast(more.schema["more"].dataType))
    return more.unionByName(rest).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(known, 256).alias("base_sha256"),
        F.concat_ws(",", F.when(known != "", known), span_list(F.col("more"))).alias("spans"),
    )
