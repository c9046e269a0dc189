"""Predefined queries over a data directory that contains the standard tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. A query that wraps a job runs it in
a scratch folder and returns its output. Each module has a ``<module>_sql`` counterpart with the
equivalent DuckDB SQL; the tests compare their results.
"""
