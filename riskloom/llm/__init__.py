"""Operators for preparing text corpora: deduplication, scoring, search, mixing and tokenising."""
