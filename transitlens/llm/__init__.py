"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its real outputs (texts, spans, token ids, scores).  ``queries`` applies the
operators to a folder of corpus tables.  Python code inside tasks works on
Arrow batches; Spark partitions, shuffles and joins the rows.
"""
