"""Sponsor list processing: edits and history, network analysis, and entity resolution."""
