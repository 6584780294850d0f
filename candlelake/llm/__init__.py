"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (any table, any
column names); ``queries`` applies them to a folder's ``documents`` table.
"""
