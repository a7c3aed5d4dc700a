"""Prepare text corpora for LLM training: filtering, deduplication, sanitisation, tokenisation and layout.

Nothing else in the library depends on this package. See README.md in this directory for details of each operator.
"""
