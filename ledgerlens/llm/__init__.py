"""Operators that prepare text, web pages and vectors for model training.

Each module holds one operator with its general interface and the job that applies
it to the corpus tables (``documents``, ``pages``, ``labels``, ``embeddings``) stored
as ``<source_dir>/<table>.parquet``.
"""
