"""Operators that turn a document corpus into training data for language models.

Nothing else in the library imports this package. Each module holds one
operator with its own interface; ``queries`` applies them to the tables of a
folder.
"""
