"""Structured Streaming versions of the daily batch jobs.

Exports contain duplicates and rows that arrive weeks late. Late data must not be dropped, so no
stream uses a watermark. State therefore grows with the number of keys and should be kept in RocksDB.
"""
