"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames.  ``queries`` applies them to stored
tables, and ``corpus_pipeline`` at the top of the repository chains five of them.
"""
