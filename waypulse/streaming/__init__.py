"""Structured Streaming jobs. Each takes a streaming DataFrame and returns its running query.

By default a job processes the available data and stops; with an ``every`` trigger interval it keeps running.
In both modes it resumes from its checkpoint, and replaying a micro-batch is idempotent.
"""
