"""Structured Streaming jobs that keep the stored layers up to date.

No job uses a watermark: trips arrive weeks late, and a single bad timestamp would advance the
watermark past all of them. Spark replays the last micro-batch after a restart, so every job applies
batches idempotently, even if an earlier attempt only partially completed.
"""
