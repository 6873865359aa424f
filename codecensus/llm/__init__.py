"""Operators that prepare text corpora for training language models.

Each module is one operator on a table of documents (or vectors) and returns
a DataFrame; ``jobs`` applies them to the tables under a folder.
"""
