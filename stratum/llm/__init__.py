"""Operators that prepare large text corpora for model training.

Each module holds one operator over DataFrames; :mod:`stratum.llm.queries`
applies them to the corpus tables of a folder.
"""
