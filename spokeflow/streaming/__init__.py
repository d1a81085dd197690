"""Structured Streaming versions of the jobs.

Reports and rides are processed no matter how late they arrive, so no watermarks are used. The tables
themselves hold the deduplication state, and every write is idempotent under micro-batch replay.
"""
