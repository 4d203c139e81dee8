"""Prepare text corpora for training language models: filter, deduplicate, redact, archive, encode and pack.

Operators take a DataFrame with ``doc_id`` and ``text``. They read no other columns, so extra columns
may have any name; operators that return documents pass them through unchanged. Null text is treated
as empty and a null ``doc_id`` as a regular id. Nothing else in the library imports this package.
"""
