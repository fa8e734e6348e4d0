"""Predefined queries over a data directory in the standard layout (see ``sources.dataset``).

Each is a function of ``(spark, folder)`` that runs a job or an operator with default settings.
Queries that write output take the destination as ``out``, defaulting to a new directory under
``spark.checkpoint.dir``. Where the result can be expressed in SQL, a reference DuckDB statement
accompanies the query as its specification, and the tests compare the two.
"""
