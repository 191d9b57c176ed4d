"""Entry points for all jobs and reports, each taking a SparkSession and a data directory.

The directory contains the input tables as `<name>.parquet`. Queries that write output use a new
scratch directory; to keep the output, call the underlying job with your own path.
"""
