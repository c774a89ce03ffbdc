"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; Spark partitions and shuffles the
work, and inside a task whole Arrow batches are handled as flat numpy arrays.
"""
