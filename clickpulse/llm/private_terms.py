"""Find personal data in texts, and the terms around it that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. A name or customer number that stands
beside such a value again and again tells as much as the value itself. How much is estimated from the
whole corpus: with the value's information content ``IC(c) = -log p(c)`` and the pointwise mutual
information ``PMI(c, t)`` of value and term, the term discloses the share ``PMI / IC`` of it. Terms
above a threshold are marked wherever they occur, and generalised in the cleaned text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from clickpulse.llm.components import stored

#: Patterns of the kinds, in the order that breaks ties. Each begins where no earlier character could
#: belong to the match, so that a search takes time in proportion to the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this character has no match.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
TERM = r"[\p{L}\p{M}\p{N}]+"

#: The share of a value's information content from which a term discloses it.
DISCLOSED = 0.9
#: A term stands beside a value if at most this many characters lie between them.
REACH = 80
BLOCK = 500


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def running_sums(numbers: Column) -> Column:
    """Sums of an array's first elements. Blocks keep the time for appending in proportion to its size."""
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(numbers) - 1, F.lit(0)), F.lit(BLOCK)), lambda at: F.slice(numbers, at + 1, BLOCK))

    def sums(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    whole = F.aggregate(blocks, F.array(F.array(F.lit(0))), lambda done, block: F.concat(done, F.array(
        let(sums(block, F.element_at(F.element_at(done, -1), -1)), lambda s: F.slice(s, 2, F.greatest(F.size(s) - 1, F.lit(1)))))))
    return F.flatten(F.slice(whole, 2, F.greatest(F.size(whole) - 1, F.lit(1))))


def found_at(text: Column, pattern: str, item: Callable[[Column, Column, Column, Column], Column]) -> Column:
    """``item(match, start, text before, text after)`` for all matches; ``start`` counts characters from 0."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))

    def items(p: Column) -> Column:
        lengths = F.zip_with(p["found"], p["gaps"], lambda m, g: F.char_length(g) + F.coalesce(F.char_length(m), F.lit(0)))
        return let(running_sums(lengths), lambda ends: F.transform(p["found"], lambda m, i: item(
            m, F.get(ends, i) - F.char_length(m), F.get(p["gaps"], i), F.get(p["gaps"], i + 1))))

    return let(parts, lambda p: F.when(F.size(p["found"]) > 0, items(p)))


def beside(before: Column, after: Column) -> Column:
    """The lower-cased terms next to a match; a term that the reach cuts is left out."""
    before = F.when(F.char_length(before) > REACH, F.regexp_replace(F.right(before, F.lit(REACH)), "^" + TERM, "")).otherwise(before)
    after = F.when(F.char_length(after) > REACH, F.regexp_replace(F.left(after, F.lit(REACH)), TERM + "$", "")).otherwise(after)
    return terms(F.concat_ws(" ", before, after))


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {"email": F.lit(True), "ip": match.rlike(IP_PARTS), "card": F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(10, 15)}[kind]


def base_spans(text: Column, context: bool = False) -> Column:
    """Valid matches of all kinds as (start, place of the kind in ``PATTERNS``, end), in this order.

    With ``context``, also the ``value`` in one spelling and the terms ``beside`` it.
    """
    text = F.coalesce(text, F.lit(""))
    spans = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        def item(match: Column, start: Column, before: Column, after: Column) -> Column:
            more = [F.lower(F.regexp_replace(match, "[ ().-]", "") if kind in ("card", "phone") else match).alias("value"),
                    beside(before, after).alias("beside")] if context else []
            return F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + F.char_length(match)).alias("end"), is_valid(kind, match).alias("valid"), *more)
        found = found_at(text, pattern, item)
        spans.append(F.when(F.contains(text, F.lit(MARKS[kind])), found) if kind in MARKS else found)
    every = F.filter(F.flatten(F.array_compact(F.array(*spans))), lambda s: s["valid"])
    return every if context else F.array_sort(F.transform(every, lambda s: F.struct(s["start"], s["kind"], s["end"])))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each term occurs in all texts."""
    return docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))


def disclosing_terms(docs: DataFrame, text: str = "text", threshold: float = DISCLOSED) -> DataFrame:
    """Terms that disclose a personal value, with the largest share they disclose of one.

    A term counts only if it stands beside the value in two places that otherwise have little in
    common, as every word of a copied text would disclose a value in it.
    """
    mentions = docs.select(F.explode(base_spans(F.col(text), context=True)).alias("m")).groupBy(
        "m.value", F.array_sort(F.array_distinct("m.beside")).alias("beside")).agg(F.count("*").alias("n"))
    mentions = stored(mentions, "mentions")
    values = mentions.groupBy("value").agg(F.sum("n").alias("n_value"), F.count("*").alias("places")).where("places > 1").drop("places")
    pairs = (mentions.select("value", "n", F.explode("beside").alias("term"))
             .groupBy("value", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("places"))
             .where("places > 1").drop("places").join(values, "value"))
    counts = stored(word_counts(docs, text), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    share = 1 - F.log2(F.greatest(F.col("n") / F.col("n_both"), F.lit(1.0))) / F.log2(F.lit(float(total)) / F.col("n_value"))
    likely = stored(pairs.join(counts, "term").select("value", "term", share.alias("disclosed")).where(F.col("disclosed") >= threshold), "value-terms")
    return likely.join(in_unlike_places(likely, mentions), ["value", "term"]).groupBy("term").agg(F.max("disclosed").alias("disclosed"))


def likeness(a: str, b: str) -> Column:
    """The share of two places' terms that both have."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def in_unlike_places(pairs: DataFrame, mentions: DataFrame) -> DataFrame:
    """The (value, term) pairs for which two places with the term share less than half of their terms.

    Each place is compared with one of its pair, which settles most pairs. One minus the likeness is
    a distance, so of two unlike places at least one is less than 75 % like that first one. Only
    such places of the pairs still open are compared with all others.
    """
    key = ["value", "term"]
    places = mentions.select("value", "beside", F.explode("beside").alias("term")).join(pairs, key, "left_semi")
    firsts = places.groupBy(*key).agg(F.min("beside").alias("first"))
    compared = stored(places.join(firsts, key).select(*key, "beside", likeness("beside", "first").alias("like_first")), "places")
    least = compared.groupBy(*key).agg(F.min("like_first").alias("least"))
    # a little more than 75 %, for rounding
    still_open = least.where("least >= 0.5 AND least < 0.7501").select(*key)
    rest = compared.join(still_open, key)
    others = rest.select(*key, F.col("beside").alias("other"))
    unlike = rest.where("like_first < 0.7501").join(others, key).where(likeness("beside", "other") < 0.5)
    return least.where("least < 0.5").select(*key).unionByName(unlike.select(*key).distinct())


def with_private_spans(docs: DataFrame, disclosing: DataFrame, text: str = "text", spans: str = "spans", cleaned: str = "cleaned_text") -> DataFrame:
    """``docs`` with the places of personal data and disclosing terms, and the text without them.

    ``spans`` lists (start, kind, end) in characters, end exclusive, by start; ``kind`` counts through
    ``PATTERNS``, and disclosing terms follow as the last one. A term inside a personal value has no
    span of its own. In ``cleaned``, a kind's name in brackets stands for each value, ``[number]`` or
    ``[name]`` for each term. A null text has no spans and stays null. Repeated rows stay; columns that
    already have these names are replaced.
    """
    key, found = "text key of spans", "terms of text key"
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.md5(whole.cast("binary")))
    texts = docs.select(digest.alias(key), F.explode(F.array_distinct(terms(whole))).alias("term"))
    marked = texts.join(disclosing.select("term"), "term").groupBy(key).agg(F.collect_set("term").alias(found))
    docs = docs.withColumn(key, digest).join(marked, key, "left")
    added = F.when(F.col(found).isNotNull(), F.filter(found_at(whole, TERM, lambda m, start, *_: F.struct(
        start.alias("start"), F.lit(len(PATTERNS)).alias("kind"), (start + F.char_length(m)).alias("end"),
        F.array_contains(F.col(found), F.lower(m)).alias("known"))), lambda s: s["known"]))
    free = lambda base: F.filter(added, lambda a: ~F.exists(base, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    every = let(base_spans(F.col(text)), lambda base: F.when(F.col(found).isNull(), base).otherwise(F.array_sort(F.concat(
        base, F.transform(free(base), lambda a: F.struct(a["start"], a["kind"], a["end"]))))))
    return docs.withColumn(spans, every).withColumn(cleaned, without_values(F.col(text), F.col(found))).drop(key, found)


def replaced(text: Column, pattern: str, by: Callable[[Column], Column]) -> Column:
    """``text`` with ``by(match)`` in place of each match."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return let(parts, lambda p: F.array_join(F.zip_with(p["gaps"], p["found"], lambda g, m: F.concat(g, F.coalesce(by(m), F.lit("")))), ""))


def without_values(text: Column, found: Column) -> Column:
    for kind, pattern in PATTERNS.items():
        text = let(text, lambda t: F.when(t.rlike(pattern), replaced(t, pattern, lambda m: F.when(is_valid(kind, m), F.lit(f"[{kind}]")).otherwise(m))).otherwise(t))
    name = lambda m: F.when(m.rlike("^[0-9]+$"), F.lit("[number]")).otherwise(F.lit("[name]"))
    return F.when(found.isNull(), text).otherwise(replaced(text, TERM, lambda m: F.when(F.array_contains(found, F.lower(m)), name(m)).otherwise(m)))


def spans_of_kind(spans: Column, kind: str) -> Column:
    """How many spans are of this kind of personal value."""
    number = list(PATTERNS).index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, [*PATTERNS, "term"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
