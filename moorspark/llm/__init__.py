"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``jobs`` applies them to the tables of a folder.
"""
