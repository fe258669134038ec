"""Structured Streaming jobs.

Each job takes a streaming DataFrame and its target tables, and returns a writer that has not been started.
``runner.start`` sets its checkpoint location and trigger. All jobs are idempotent, because Spark may
replay a micro-batch after a failure.
"""
