"""Aggregations and table operators over lake rows, sketches, offsets and batch outputs."""
