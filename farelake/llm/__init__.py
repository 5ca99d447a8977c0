"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. See
:mod:`farelake.llm.corpus` for how they handle nulls, duplicate rows and extra columns.
"""
