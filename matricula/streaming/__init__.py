"""Incrementally update tables from export streams, regardless of arrival order or batching.

Rows are deduplicated by key in Spark's state store, with no watermark, so late data is never
dropped. Each micro-batch writes only its own keys and reads only their partitions. Each job
processes the data that arrived since its last run and then stops. Replaying a batch is idempotent.
"""
