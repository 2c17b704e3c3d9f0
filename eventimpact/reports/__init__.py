"""Reporting layer: dashboard tables, mart summaries and ad hoc SQL."""
