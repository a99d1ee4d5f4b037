"""Operators that turn a corpus of documents, web pages and embeddings into training data.

Each module implements an operator or one of its components; :mod:`lendlake.llm.queries` applies them to whole
tables. Nothing else in the library depends on this package.
"""
