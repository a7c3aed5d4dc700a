"""Readers for external sources: feed archives, web pages, CSV files, quotes and storage listings."""
