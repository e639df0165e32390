"""Operators that prepare text corpora for training language models, each a function of DataFrames.

Every operator works over whole tables and whole texts; ``llm.queries`` applies them to the standard tables.
"""
