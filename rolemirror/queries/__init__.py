"""Entry points for all jobs and reports, each taking a SparkSession and a Parquet data directory.

The directory is read as a ``sources.dataset.Dataset``. Queries that write files also accept an
``output_dir``, which defaults to a new directory in the cluster's shared workspace.
"""
