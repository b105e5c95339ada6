"""Preparing text corpora for language-model training.

Each module holds one operation: a function from DataFrames to DataFrames, and
a job over a folder of ``<table>.parquet`` files.  Nothing else in the library
imports this package.
"""
