"""Preparation of text collections for language-model training.

Operators take a DataFrame of documents (an id and a text column) and return
a DataFrame.  Nothing outside this package imports it.
"""
