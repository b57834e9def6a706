"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and plain parameters and returns a DataFrame;
``jobs`` holds the thin functions that apply them to a folder of tables.
"""
