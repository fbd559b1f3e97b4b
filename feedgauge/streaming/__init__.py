"""Structured Streaming jobs that incrementally update tables as log files arrive.

Events can arrive arbitrarily late and must never be dropped, so no watermark could evict entries
from Spark's state store. Instead, the jobs keep their state in Parquet, partitioned by event date,
where a day needs no processing until it receives a new event. Each micro-batch reads the state for
its own users only and applies the resulting delta to the running totals.
"""
