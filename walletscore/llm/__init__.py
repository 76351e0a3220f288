"""Corpus preparation for language model training: filtering, near-duplicate detection, tokenization and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on
this subpackage.
"""
