"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, conversations or
vectors; ``queries`` applies them, with production parameters, to whole tables.
"""
