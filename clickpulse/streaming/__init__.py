"""Streaming: the live Structured Streaming jobs and their batch recomputations.

``jobs`` holds the live queries (archive, running counts and sketches, served tables, idle
expiry). ``replay`` recomputes, from a retained copy of the topic, exactly what those queries
report when the topic is consumed in 4-second micro-batches (slots of the message time); it is
used for backfills, audits and to reconcile the stream with the lake.
"""
