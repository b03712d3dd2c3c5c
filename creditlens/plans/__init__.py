"""Runnable report jobs.

Every job takes ``(spark, data_dir)``, reads the tables of that data folder (see
:mod:`creditlens.sources.tables`) and returns the report as a lazy DataFrame. Parameters such as
``n``, ``as_of`` or thresholds are keyword arguments with the dashboard's defaults.

Some jobs carry a DuckDB statement of the same report (constants ending in ``_SQL``). Each is
an independent statement of what the report returns, written over the raw tables, and the
test suite compares the Spark job with it.
"""
