"""Scalar column functions: time buckets, action indicators, ratios, text and JSON shaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.schemas import EVENT_FIELDS

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# The three counted actions and their result columns. Matching is exact: case and spaces matter.
COUNTED_ACTIONS = [
    ("purchase", "purchase_count"),
    ("add_to_cart", "add_to_cart_count"),
    ("page_view", "page_view_count"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column | str, denominator: Column | str | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    den = F.lit(denominator) if isinstance(denominator, int) else _col(denominator)
    return F.call_function("div", _col(numerator), den)


def hour_bucket(ms: Column | str) -> Column:
    """Start of the UTC hour of an epoch-millisecond time: ``ms div 3600000 * 3600000``."""
    return int_div(ms, MS_PER_HOUR) * F.lit(MS_PER_HOUR)


def day_bucket(ms: Column | str) -> Column:
    """Start of the UTC day of an epoch-millisecond time."""
    return int_div(ms, MS_PER_DAY) * F.lit(MS_PER_DAY)


def action_counts(action: Column | str = "action") -> list[Column]:
    """Aggregates counting exact 'purchase', 'add_to_cart' and 'page_view' actions.

    A null or other action adds nothing but still makes its group, so a group with only other
    actions has three zeros.
    """
    a = _col(action)
    return [F.count_if(a == F.lit(value)).alias(name) for value, name in COUNTED_ACTIONS]


def views_per_purchase(page_views: Column | str = "page_view_count",
                       purchases: Column | str = "purchase_count") -> Column:
    """Page views per purchase as an integer quotient; 0 when there are no purchases."""
    p = _col(purchases)
    return F.when(p == 0, F.lit(0).cast("long")).otherwise(int_div(page_views, p)).cast("long")


def sketch_key(visitor: Column | str = "visitor") -> Column:
    """Visitor string as fed to HyperLogLog sketches.

    Spark's sketch skips empty strings, while exact counts count ``''`` as a visitor, so every
    visitor gets a one-character prefix. Nulls stay null and are skipped.
    """
    return F.concat(F.lit("v"), _col(visitor))


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def _unquote(field: Column) -> Column:
    quoted = field.rlike('(?s)^".*"\\z')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_field_split(text: Column | str) -> tuple[Column, Column]:
    """Split ``brand,name`` at the first comma outside double quotes.

    A quoted field loses its enclosing quotes (doubled quotes inside become one) and keeps its
    commas. Spaces, case and Unicode form are kept. Text without such a comma is all first
    field and has a null second field; null text gives nulls.
    """
    t = _col(text)
    first_raw = F.regexp_extract(t, '^("(?:[^"]|"")*"|[^,]*)', 1)
    has_sep = F.substring(t, F.length(first_raw) + 1, 1) == F.lit(",")
    rest = F.substring(t, F.length(first_raw) + 2, 1 << 30)
    first = F.when(t.isNull(), F.lit(None).cast("string")).otherwise(_unquote(first_raw))
    second = F.when(has_sep, _unquote(rest))
    return first, second


def event_json(prefix: str = "") -> Column:
    """The seven event fields as one JSON object string; null fields are written as JSON null."""
    return F.to_json(
        F.struct(*[F.col(prefix + name).alias(name) for name in EVENT_FIELDS]),
        {"ignoreNullFields": "false"},
    )


def log_fields() -> Column:
    """The event's fields joined by tabs, in wire order; a null field prints as ``null``.

    No quoting or escaping: tabs, quotes or non-ASCII inside a field pass through unchanged.
    """
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in EVENT_FIELDS]
    return F.concat_ws("\t", *parts)


def log_line() -> Column:
    """The event as one tab-separated log line ending in a newline."""
    return F.concat(log_fields(), F.lit("\n"))
