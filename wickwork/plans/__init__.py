"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory with one ``<name>.parquet`` per input table. A query that runs a job creates a
new store under ``spark.checkpoint.dir`` and returns the output read back from it. The ``*_sql`` modules
are reference implementations in DuckDB SQL, independent of the Spark code, for use in tests.
"""
