"""Operators that prepare text corpora, page archives and embeddings for model training.

Each module holds one operator with its own general interface, and a job of the shape
``job(spark, base) -> DataFrame`` that applies it to a whole table under ``base``.
Nothing outside this subpackage imports it.
"""
