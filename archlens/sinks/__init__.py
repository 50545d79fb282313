"""Fact tables with keyed upsert, and the search-index export."""
