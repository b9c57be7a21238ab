"""End-to-end jobs that run against a directory of input tables.

A plan is a function that takes a SparkSession and that directory and returns a DataFrame. Plans
that write topics, files, stores or checkpoints put them under ``root``, in a directory named after
the plan. On a rerun with the same root, streams resume from their checkpoints and batch outputs are
overwritten. Without a root, each run uses a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with the DuckDB reference queries used by the tests.
"""
