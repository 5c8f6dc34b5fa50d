"""Operators for building language-model training data from a table of documents.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and
returns a DataFrame; ``spindle.llm.queries`` binds them to a folder of Parquet
tables. Operators that need Python run it over Arrow batches inside Spark's
tasks, a bounded number of bytes at a time.
"""
