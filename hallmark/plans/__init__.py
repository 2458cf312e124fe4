"""Jobs over the chain's tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding ``bill_lines.parquet``, ``stock_counts.parquet``,
``catalogue.parquet``, ``customer_master.parquet`` and ``metal_rates.parquet``.
Constants ending in ``_SQL`` restate a job's result in DuckDB SQL over the
same tables (registered as views under their names); the tests compare both.
"""
