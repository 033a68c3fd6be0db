"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that also write files take an `output_dir`. Rerunning with the same `output_dir` overwrites those
files; if it is omitted, the job writes to a new directory under `spark.checkpoint.dir`.

The `*_sql` modules contain DuckDB SQL reference implementations that the tests compare the jobs against.
"""
