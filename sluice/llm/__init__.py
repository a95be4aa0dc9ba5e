"""Preparation of text corpora for training language models.

Each module is one operation over a table of documents, pages or vectors; :mod:`.jobs` applies
them to whole tables. Nothing else in the library imports this package.
"""
