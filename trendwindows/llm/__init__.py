"""Preparation of text corpora for training language models.

Operators over tables of documents and web pages: quality rules and a quality
classifier, near-duplicate and repeated-passage removal, tokenising, packing,
token files, web archives and URL filters.  ``queries`` applies each to the
stored tables; ``corpus_pipeline`` chains five of them.
"""
