"""Named queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`; call the underlying job to
choose the output path. Where a query can be expressed in SQL, the sibling module `<name>_sql` holds
a DuckDB reference implementation, and the tests check that both give the same result.
"""
