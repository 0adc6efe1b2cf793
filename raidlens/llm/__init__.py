"""Preparing text for language models: quality, duplicates, mixing, packing, scoring and search.

Nothing else in the library imports this package.
"""
