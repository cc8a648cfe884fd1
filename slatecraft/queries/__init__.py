"""Predefined queries that each take a Spark session and the input table directory.

Queries that write output use a new directory under `spark.checkpoint.dir`; call the jobs in
`slatecraft.plans` and `slatecraft.streaming` to choose the output path. Each `<area>_sql` module
holds the DuckDB reference queries that the tests compare the results of `<area>` against.
"""
