"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``tables`` holds one function of
(spark, data_dir) per job, which applies an operator to its whole table.
"""
