"""Incident analytics on Spark.

Ingests public-safety incident reports from CSV export files and from an
event-bus topic of JSON messages, sets malformed records aside with a
reason, enriches incidents from an offense-code lookup, and reports counts
by hour of day, counts by school type, and per-district totals and rates
over sliding event-time windows, in batch and as a stream.
"""

__version__ = "0.1.0"
