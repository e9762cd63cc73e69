"""Prepare text corpora for language-model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for the operators.
"""
