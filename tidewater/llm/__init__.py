"""Operators that prepare text for language-model training.

Every operator takes DataFrames and column names, and ``queries`` applies each
to the tables of a folder.
"""
