"""trailscope: audit-trail analytics on Apache Spark.

Raw audit envelopes (one row per delivered API event, with the event record as
JSON text) are validated, parsed, flattened and deduplicated into a wide event
table, the *trail*.  Every report in :mod:`trailscope.plans` is a function of
that trail DataFrame, so the same code runs over a fresh feed or over the
day-partitioned store written by :mod:`trailscope.operators.store`.
"""

from trailscope.operators.trail import build_trail, classify_envelopes

__all__ = ["build_trail", "classify_envelopes"]
