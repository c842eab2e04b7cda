"""Operators for preparing text corpora: cleaning, de-duplication, scoring, tokens and packing."""
