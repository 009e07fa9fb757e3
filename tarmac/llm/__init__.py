"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` holds the ready-made jobs of
(spark, folder) over a folder of Parquet tables.  Rows that repeat an id, null ids, null or
empty texts, empty tables and extra columns are all allowed; each operator's docstring says
what it returns for them.
"""
