"""Spark jobs: functions of `(spark, data_dir)` that connect input tables, operators and outputs.

`data_dir` contains the input tables (see `sources.schemas`). Jobs that write output take the output
path as an additional argument, defaulting to a new directory under `spark.checkpoint.dir`.

Most modules have a `_sql` counterpart with a reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests check each job's results against that reference.
"""
