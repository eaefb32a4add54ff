"""Structured Streaming jobs over the update feed and the score log.

Each run ingests the files added since the last run with the same output directory, updates its
stored table and returns it. With ``poll_seconds`` set, it keeps running instead.

Data can arrive arbitrarily late, so there is no watermark and late rows are never dropped.
Deduplication state therefore grows with the number of distinct ids, and is kept in RocksDB
instead of on the heap.
"""
