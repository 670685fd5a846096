"""Structured Streaming jobs over files in the landing zone.

Most use ``foreachBatch`` and keep their state in small store tables. Unlike a per-key stateful
function, this allows partial aggregation before the shuffle, so a hot symbol is never concentrated
in a single task, and a lagging symbol's rows are never dropped by a global watermark.
State, output and batch ID are committed in one transaction, which gives exactly-once semantics.
"""
