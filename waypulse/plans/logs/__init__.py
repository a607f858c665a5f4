"""Queries for log shipping, ingestion, search and retrieval."""
