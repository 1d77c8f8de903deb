"""Structured Streaming versions of the batch loads.

Duplicates and changes can arrive arbitrarily late and must still be handled, so no watermark could
safely evict state. The jobs therefore keep their state in their partitioned output tables, and each
micro-batch reads only the partitions it affects. Batch writes are idempotent, which gives each job
exactly-once semantics across restarts.
"""
