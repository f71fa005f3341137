"""Complete jobs over the project's tables.

Every public job takes ``(spark, root)`` where ``root`` is the folder holding
the Parquet tables, and returns a DataFrame.  A job whose result can be stated
in SQL carries that SQL beside it as a constant ending in ``_SQL``; the test
suite runs it in DuckDB over the same files and compares.
"""
