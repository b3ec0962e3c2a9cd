"""Operators for preparing text corpora: near-duplicates, archives, toxicity,
sharding, language, vector search, licences, packing, test-set leaks and quotes.

Each module holds one operator on general DataFrames; ``queries`` applies them
to the tables of a folder. Nothing outside this package imports it.
"""
