"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets the
trigger and checkpoint location, or uses :func:`candlemill.streaming.landing.drain`.

Corrections can arrive months late and no row may be dropped, so the jobs use no watermarks. History
is stored in partitioned tables to avoid unbounded state store growth. Writes are idempotent, so a
micro-batch that Spark replays after a failure produces the same result.
"""
