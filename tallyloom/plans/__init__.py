"""Ready-to-run jobs that operate on a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
take ``out_dir``; see :class:`tallyloom.sources.warehouse.Warehouse` for details. Companion
``*_sql`` modules compute the same results in DuckDB SQL as a cross-check.
"""
