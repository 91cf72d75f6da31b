"""Operators that prepare text for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators select only the columns
they need, so extra input columns never collide with internal ones. Filters preserve their input columns.
"""
