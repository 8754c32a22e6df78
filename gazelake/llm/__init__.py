"""Prepare text corpora for language-model training: filtering, deduplication, scanning, tokenization and packing.

The operators read a table with ``doc_id`` and ``text`` columns and ignore all other columns, regardless of name.
Null text is treated as an empty string. See README.md in this folder for an overview.
"""
