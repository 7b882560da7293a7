"""Training-data operators: fingerprints, tokenisation, mixing, sharding,
language identification, chat collapsing, deduplication, scoring and quality
rules for tables of text documents.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of one folder and returns compact results per document.
"""
