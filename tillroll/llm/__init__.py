"""Operators for preparing text corpora: tokenizing, language and licence
detection, extraction, filtering, deduplication and sharding.

Every operator takes and returns DataFrames. Nothing else in the library
imports this package.
"""
