"""Operators for preparing text corpora and embeddings for model training.

Each module holds one operator with a general interface over DataFrames and,
at its end, the job that applies it to a folder's tables.
"""
