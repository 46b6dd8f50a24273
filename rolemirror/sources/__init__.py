"""Readers and writers for extracts, incoming files, reports and stored tables."""
