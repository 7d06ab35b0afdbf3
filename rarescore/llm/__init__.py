"""Operators that prepare text and embeddings for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its
own parameters, and a thin ``(spark, data_dir)`` report on the ``documents`` or
``embeddings`` table of a data folder.  The package must be importable on the
executors (``--py-files`` or installed there), as tasks run its functions.
"""
