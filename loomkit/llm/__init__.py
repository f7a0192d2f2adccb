"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with a DataFrame-in, DataFrame-out interface;
``queries`` applies them to the ``documents`` and ``embeddings`` tables.
Python functions here run inside Spark tasks, so executors need this package
on their path (``--py-files`` on a cluster).
"""
