"""Streaming jobs that incrementally update stored tables.

Late rows must never be dropped, so watermarks cannot be used to evict Spark's streaming state. Each
job therefore keeps its state in the store and merges each batch into only the affected partitions.
"""
