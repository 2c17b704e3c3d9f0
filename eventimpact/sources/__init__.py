"""Readers and parsers for landing data: API responses, price deliveries and the sponsor list."""
