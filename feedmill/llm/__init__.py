"""Operators that turn collected text into training data for language models.

Unless noted otherwise, they take DataFrames with ``doc_id`` and ``text`` columns. IDs may be
duplicated or missing, and an output column overwrites an input column of the same name.
"""
