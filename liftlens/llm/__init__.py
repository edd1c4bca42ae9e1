"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface, and the query that applies it
to the ``documents`` (or ``embeddings``) table of a data folder.
"""
