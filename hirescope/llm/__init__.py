"""Operators that prepare a text corpus for language-model training.

Each module holds one operator (``DataFrame -> DataFrame``, with its own
parameters) and the query that runs it over a folder of tables. Documents are
rows of ``doc_id`` and ``text``; other columns pass through where an operator
returns documents.
"""
