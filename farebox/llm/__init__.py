"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator and the ready-made job that applies it to the
tables of a data folder.  Nothing else in the library imports this package.
"""
