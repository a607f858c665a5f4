"""Queries for the log dashboard panels."""
