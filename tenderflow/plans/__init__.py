"""Named queries, each a function of (spark, data_dir) that reads from a directory of input tables.

Queries run the jobs and analytics on the tables defined in `tables` with default settings. Any
output is written to a new directory under `spark.checkpoint.dir`. Each module has a matching
`NAME_sql` module with an independent DuckDB SQL implementation, and the tests compare the two.
"""
