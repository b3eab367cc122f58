"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function over
documents with an id and a text column; ``jobs`` applies them to the stored
``documents`` table.
"""
