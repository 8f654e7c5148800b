"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows may arrive arbitrarily late and must never be dropped, so state cannot be evicted with a
watermark. These jobs therefore store their state in partitioned tables, and each micro-batch
appends only its own data. Replaying a micro-batch is idempotent.
"""
