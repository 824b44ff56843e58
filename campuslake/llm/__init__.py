"""Preparation of text corpora for training language models.

One module per job; each takes DataFrames and returns a DataFrame.  Nothing
else in the library depends on this subpackage.
"""
