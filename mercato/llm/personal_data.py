"""Personal data: identifiers with a fixed form, and further ones that stand in the same contexts.

Emails, IP addresses, payment cards and phone numbers are found by their form. They are the seeds of a graph of
identifiers and the words before them. A context is trusted as far as the identifiers in it are; a word with a
digit or an at sign is trusted as far as all its contexts are. After a few rounds, such words are personal data
where they stand in a trusted context, and only there. Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
#: Each pattern takes the longest match without going back, so that its time is proportional to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": r"\+[0-9]"}
WORD = r"[^\s0-9@]*+[0-9@][^\s]*+"
#: A word of digits, brackets, dots and hyphens, without the punctuation after it.
DIGITS = r"[().-]*+[0-9]++(?:[().-]++[0-9]++)*+\)*+(?=[.,;:!?-]*+(?:\s|$))"
#: Neighbouring words of digits are one candidate, as in a number written in groups.
LIKELY = rf"(?<![^\s])(?:\+?+{DIGITS}(?:\x20++(?:[.-]\x20++)?+{DIGITS})*+|{WORD})"
CONTEXT_CHARS = 80
BLOCK, PAGE_BITS = 64, 11
MIN_SEEDS, MIN_TRUST, ROUNDS = 3, 0.8, 2

Span = "array<struct<kind: int, start: int, end: int>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """The items of an array, BLOCK at a time; an empty array has no blocks."""
    blocks = bound(items, lambda whole: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(whole) - 1, F.lit(0)), F.lit(BLOCK)), lambda first: F.slice(whole, first + 1, F.lit(BLOCK))))
    return F.filter(blocks, lambda block: F.size(block) > 0)


def gathered(items: Column, nothing: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Fold an array into a place in a text, `at`, and an array or text that every step extends, `out`.

    Each step copies what it extends. What a block adds is therefore gathered before it joins the rest.
    """
    def add(state: Column, block: Column) -> Column:
        part = F.aggregate(block, F.struct(state["at"].alias("at"), nothing.alias("out")), step)
        return bound(part, lambda more: F.struct(more["at"].alias("at"), F.concat(state["out"], more["out"]).alias("out")))

    return F.aggregate(in_blocks(items), F.struct(F.lit(0).alias("at"), nothing.alias("out")), add)


def pages(text: Column) -> Column:
    """A text in stretches of 2 ** PAGE_BITS characters, so that `between` need not count from its beginning."""
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(1 << PAGE_BITS))
    return F.transform(starts, lambda start: F.substring(text, start + 1, F.lit(1 << PAGE_BITS)))


def between(text_pages: Column, start: Column, end: Column) -> Column:
    """The characters from `start` to before `end`; none if that is no stretch."""
    first = F.shiftright(start, PAGE_BITS)
    count = F.greatest(F.shiftright(end - 1, PAGE_BITS) - first + 1, F.lit(0))
    some = F.array_join(F.slice(text_pages, first + 1, count), "")
    return F.substring(some, start - F.shiftleft(first, PAGE_BITS) + 1, F.greatest(end - start, F.lit(0)))


def located(text: Column, pattern: str) -> Column:
    """start and value of every match of a pattern, from the lengths of the matches and of the text between."""
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    matches = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(state: Column, match: Column) -> Column:
        at = state["at"] + match["gap"]
        more = F.array(F.struct(at.cast("int").alias("start"), match["value"].alias("value")))
        return F.struct((at + F.coalesce(F.length(match["value"]), F.lit(0))).cast("int").alias("at"),
                        F.when(match["value"].isNull(), state["out"]).otherwise(F.concat(state["out"], more)).alias("out"))

    return gathered(matches, F.array().cast("array<struct<start: int, value: string>>"), step)["out"]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the sum of digits a multiple of ten."""
    def weighed(i: Column) -> Column:
        digit = F.substring(F.reverse(number), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(number))
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    number = digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return F.when(F.length(number).between(13, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(number).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of all identifiers that have a fixed form, by kind and start; ends are exclusive, in code points."""
    found = []
    for number, kind in enumerate(KINDS):
        valid = F.filter(located(text, PATTERNS[kind]), lambda match: is_valid(kind, match["value"]))
        spans = F.transform(valid, lambda match: F.struct(
            F.lit(number).alias("kind"), match["start"].alias("start"), (match["start"] + F.length(match["value"])).alias("end")))
        found.append(F.when(text.rlike(SIGNS[kind]), spans.cast(Span)).otherwise(F.array().cast(Span)))
    return F.concat(*found)


def with_spans(documents: DataFrame) -> DataFrame:
    """row (all columns of `documents`), text (null as empty), key (of id and text) and base (base spans)."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    return rows.withColumn("base", base_spans(F.col("text")))


def mentions(documents: DataFrame) -> DataFrame:
    """Every identifier and every other candidate, a word with a digit or an at sign or a number written in groups:
    key, kind (null for the others), start, end, value and context, the two words before it."""
    def end(word: Column) -> Column:
        return word["start"] + F.length(word["value"])

    def meeting(spans: Column, first: Column, last: Column) -> Column:
        return F.filter(spans, lambda span: (span["start"] < end(last)) & (span["end"] > first["start"]))

    def free(run: Column, spans: Column) -> Column:
        """A candidate that touches no identifier, or else those of its words that touch none."""
        words = F.transform(located(run["value"], rf"(?<![^\s]){WORD}"), lambda word: F.struct(
            (run["start"] + word["start"]).alias("start"), word["value"].alias("value")))
        return F.when(F.size(meeting(spans, run, run)) == 0, F.array(run)).otherwise(
            F.filter(words, lambda word: F.size(meeting(spans, word, word)) == 0))

    def others(zones: Column) -> Column:
        """Candidates are compared with the identifiers of only those zones that their block of candidates meets."""
        found = F.flatten(F.transform(in_blocks(located(F.col("text"), LIKELY)), lambda block: bound(
            F.flatten(meeting(zones, F.get(block, F.lit(0)), F.get(block, F.size(block) - 1))["spans"]),
            lambda spans: F.flatten(F.transform(block, lambda run: free(run, spans))))))
        return F.transform(found, lambda word: F.struct(
            F.lit(None).cast("int").alias("kind"), word["start"].alias("start"), end(word).alias("end"))).cast(Span)

    zones = F.transform(in_blocks(F.col("base")), lambda spans: F.struct(
        F.array_min(spans["start"]).alias("start"), F.array_max(spans["end"]).alias("end"), spans.alias("spans")))
    more = F.when(F.col("text").rlike("[0-9@]"), bound(zones, others)).otherwise(F.array().cast(Span))
    rows = documents.select("key", pages(F.col("text")).alias("pages"), F.concat("base", more).alias("spans"))
    rows = rows.select("key", "pages", F.explode("spans").alias("span"))
    before = between(F.col("pages"), F.greatest(F.col("span.start") - CONTEXT_CHARS, F.lit(0)), F.col("span.start"))
    return rows.select(
        "key", "span.kind", "span.start", "span.end", F.lower(between(F.col("pages"), F.col("span.start"), F.col("span.end"))).alias("value"),
        F.lower(F.regexp_extract(before, r"(?<![^\s])([^\s]++\s++[^\s]++)\s*+$", 1)).alias("context"))


def trusted_contexts(found: DataFrame) -> DataFrame:
    """context and kind of the contexts whose values are personal data.

    Links of the graph are counted once per value and context. A context's trust in a kind is the mean trust of
    the values in it, given MIN_SEEDS different ones that are trusted; below MIN_TRUST it counts as zero. A
    value's is the mean over all its contexts, so that a common number does not earn it from a single one.
    """
    links = found.where("context != ''").groupBy("context", "value").agg(F.max("kind").alias("kind"))
    seeds = found.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("trust"))
    sizes = links.groupBy("context").agg(F.count("*").alias("values"))
    places = links.where("kind is null").groupBy("value").agg(F.count("*").alias("contexts"))
    trusted = seeds
    for last in [False] * (ROUNDS - 1) + [True]:
        contexts = links.select("context", "value").join(trusted, "value").groupBy("context", "kind").agg(
            F.sum("trust").alias("trust"), F.count("*").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
        contexts = contexts.join(sizes, "context").select("context", "kind", (F.col("trust") / F.col("values")).alias("trust"))
        contexts = contexts.where(F.col("trust") >= MIN_TRUST)
        if not last:
            words = links.where("kind is null").select("context", "value").join(contexts, "context")
            words = words.groupBy("value", "kind").agg(F.sum("trust").alias("trust")).join(places, "value")
            trusted = seeds.unionByName(words.select("value", "kind", (F.col("trust") / F.col("contexts")).alias("trust")))
    return contexts.groupBy("context").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))


def spotted_rows(documents: DataFrame) -> DataFrame:
    """row (all columns of `documents`), base (spans of identifiers with a fixed form) and spans (all), both in order."""
    checkpoint_root(documents.sparkSession)
    spotted = with_spans(documents)
    found = mentions(spotted).checkpoint()
    more = found.where("kind is null").drop("kind").join(trusted_contexts(found), "context")
    more = more.groupBy("key").agg(F.collect_set(F.struct("kind", "start", "end")).cast(Span).alias("more"))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(Span))))
    return spotted.join(more, "key", "left").select("row", "base", spans.alias("spans"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The rows and columns of `documents` with two more: `base` and `spans` (kind, start, end), both in order.

    `kind` is a position in KINDS. `base` holds the identifiers that have a fixed form, `spans` also those
    discovered by context. Null and empty texts have none; repeated rows have the same; an empty table gives an
    empty result. Columns of `documents` named base and spans are replaced, all others stay.
    """
    own = [F.col("row")[name].alias(name) for name in documents.columns if name not in ("base", "spans")]
    return spotted_rows(documents).select(*own, "base", "spans")


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The rows and columns of `documents`, their texts with personal data replaced by its kind in brackets."""
    whole = F.col("row")["text"]
    text = F.when(F.size("spans") > 0, redacted(whole, F.col("spans"))).otherwise(whole)
    return spotted_rows(documents).select(*[text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns])


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))

    def replace(whole: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            kept = between(whole, state["at"], span["start"])
            return F.when(span["start"] < state["at"], state).otherwise(F.struct(
                span["end"].alias("at"), F.concat(state["out"], kept, F.get(names, span["kind"])).alias("out")))

        return bound(gathered(ordered, F.lit(""), step), lambda state: F.concat(state["out"], between(whole, state["at"], F.length(text))))

    return bound(pages(text), replace)
