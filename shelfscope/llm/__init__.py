"""Corpus preparation for language model training: filtering, deduplication, packing and archive audits.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Those that return
documents preserve all other columns, except that output columns overwrite input columns of the same name.
Empty input produces empty output.
"""
