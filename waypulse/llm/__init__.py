"""Operators that turn a raw text corpus into training data for language models. See ``README.md`` in this folder.

Documents are rows with ``doc_id`` and ``text`` columns. Mixing and sharding also require a ``source`` column.
"""
