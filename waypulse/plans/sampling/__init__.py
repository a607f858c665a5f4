"""Polling roads and sampling their traffic and weather."""
