"""Batch jobs.

Each job takes a Spark session and an input location, usually `data_dir`, the directory containing
the fleet tables, and returns a DataFrame. Jobs that write output also take an `output_dir`, which
defaults to a new directory under `spark.checkpoint.dir`.

Where possible, `sql/` provides a reference implementation in plain DuckDB SQL, and the tests
compare the job results against it.
"""
