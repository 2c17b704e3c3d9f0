"""Generic DataFrame operators with no racing-specific logic.

Each stays parallel under key skew. Operators that first collect statistics scan their input more
than once, so pass them a stored or materialized table.
"""
