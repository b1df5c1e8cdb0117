"""Operators for preparing large text corpora and embeddings.

Nothing else in the library imports this subpackage; it uses the library's
general session helpers only.
"""
