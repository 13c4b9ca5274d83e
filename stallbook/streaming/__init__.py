"""Structured Streaming versions of the jobs, which process all available data and then stop.

None uses a watermark, because a week's data may arrive months late and must still be included.
Spark may retry a micro-batch after a failure, so every batch handler is idempotent.
"""
