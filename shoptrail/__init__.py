"""Clickstream analytics for online shops, built on Spark DataFrames.

The library loads page-view and transaction logs, checks them against the
stored-table contract, keeps them in columnar stores and answers questions
about page popularity, visitors, navigation, purchases and data quality.

Every report is a plain ``DataFrame -> DataFrame`` function over built-in Spark
operators, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans partial aggregation on its own.  Each report also has a ``run_*``
function taking ``(spark, tables_dir)`` that reads the stored tables from a
folder and returns the report as a lazy DataFrame.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
