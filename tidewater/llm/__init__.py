"""Operators for preparing language-model training data.

Each module holds one operator with its general interface and a job of
``(spark, tables_dir)`` that applies it to a whole table. ``text`` and
``components`` hold what several of them share. Jobs read Parquet tables named
``documents``, ``embeddings``, ``pages`` and ``labels``.
"""
