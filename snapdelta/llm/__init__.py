"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id`` long, ``text`` string); other
columns are left alone.  ``queries`` applies each operator to a stored ``documents`` table.
"""
