"""Operators that prepare text corpora for training language models:
filtering, deduplication, redaction, mixing, tokenisation and scoring.

Each module is one operator with its own general interface and a ready query
``f(spark, base_dir)`` over the tables in ``base_dir``.
"""
