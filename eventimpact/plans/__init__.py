"""Batch jobs that write to a store. Each job commits all of its tables atomically."""
