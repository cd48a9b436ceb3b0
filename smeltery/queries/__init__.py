"""Built-in queries. Each takes a SparkSession and a source directory and returns a DataFrame.

The directory contains ``<table>.parquet`` for the six source tables, the three delivery tables
and the ``extract_lines`` archive. Queries that write tables use a new scratch location.
``sql/`` contains reference SQL for the exact queries, which the tests use to verify results.
"""
