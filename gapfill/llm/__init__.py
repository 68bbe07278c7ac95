"""Operators for preparing language-model training corpora.

Each operator takes a DataFrame and column names, so it runs on any table of
documents, captures or vectors. ``jobs`` holds the thin functions of
``(spark, data_dir)`` that apply them to stored tables.
"""
