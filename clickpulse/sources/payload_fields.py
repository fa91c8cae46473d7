"""How payloads change over time: the fields of each day's messages and their JSON types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import MS_PER_DAY, int_div

_CORRUPT = "_corrupt_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def payload_fields(messages: DataFrame) -> DataFrame:
    """Per arrival day (UTC), top-level field and JSON type: how many of the day's objects have it.

    ``messages`` holds one row per offset. All fields count, also those that the event schema
    ignores; a field named twice in one object counts once. Payloads that are no JSON object are left
    out. Fields are counted per day before the day's objects are set beside them.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), int_div(F.unix_millis("timestamp"), MS_PER_DAY).cast("int"))
    text = F.concat(F.lit('{"o":['), F.col("value").cast("string"), F.lit("]}"))
    parsed = F.from_json(text, f"o array<map<string, variant>>, {_CORRUPT} string", _OPTIONS)
    objects = (messages.where(F.col("value").isNotNull() & F.is_valid_utf8(F.col("value")))
               .select(day.alias("arrival_day"), F.inline(F.array(parsed)))
               .where(F.col(_CORRUPT).isNull() & (F.size("o") == 1) & F.get("o", F.lit(0)).isNotNull())
               .select("arrival_day", F.get("o", F.lit(0)).alias("fields")))
    keys = F.map_keys("fields")
    once = F.filter(F.map_entries("fields"), lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    # The empty name cannot stand for the objects themselves, since a field may have it; null can.
    rows = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type"))),
                    F.transform(once, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type"))))
    counts = objects.select("arrival_day", F.inline(rows)).groupBy("arrival_day", "field", "json_type").agg(F.count("*").alias("message_count"))
    days = F.max(F.when(F.col("field").isNull(), F.col("message_count")))
    listed = counts.groupBy("arrival_day").agg(days.alias("object_count"), F.collect_list(F.when(
        F.col("field").isNotNull(), F.struct("field", "json_type", "message_count"))).alias("found"))
    return listed.select("arrival_day", "object_count", F.inline("found")).select("arrival_day", "field", "json_type", "message_count", "object_count")
