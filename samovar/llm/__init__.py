"""Operators that prepare text for training language models.

Each module holds one operator as a function over DataFrames and, at its
end, a ``*_job(spark, folder)`` that applies it to whole tables.  Texts are
processed in Arrow batches with numpy; Spark partitions and shuffles the
work.  Nothing else in the library imports this package.
"""
