"""Structured Streaming jobs that incrementally update stored tables.

State is kept in partitioned tables rather than in a state store: late data must never be dropped,
so no watermark could expire the state. Replaying a micro-batch after a failure is idempotent, and
scratch tables are cleaned up after each batch.
"""
