"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each to a stored corpus with production parameters. Nothing else in the
library imports this subpackage.
"""
