"""Operators that turn a corpus of documents and conversations into training data for language models.

Nothing outside this subpackage depends on it. Documents are rows with an integer ``doc_id`` and a ``text`` column.
"""
