"""Data quality audits for the feeds, the sponsor list and the store."""
