"""Column expressions shared by batch and streaming code. All run JVM-side."""

from clickpulse.functions.columns import (
    MS_PER_DAY,
    MS_PER_HOUR,
    action_counts,
    csv_field_split,
    day_bucket,
    event_json,
    hour_bucket,
    int_div,
    log_fields,
    log_line,
    sketch_key,
    strip_one_cr,
    views_per_purchase,
)

__all__ = [
    "MS_PER_DAY", "MS_PER_HOUR", "action_counts", "csv_field_split", "day_bucket", "event_json", "hour_bucket",
    "int_div", "log_fields", "log_line", "sketch_key", "strip_one_cr", "views_per_purchase",
]
