"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``blotter.llm.jobs`` applies
them to the tables of a data root.
"""
