"""creditlens: Spark-native analytics over daily per-user usage reports of an AI coding assistant.

Layers:

* ``sources``   – reading the report table, the delivered CSV line files, the catalog and the
                  user directory; writing finished reports.
* ``functions`` – column expressions shared by every job (tolerant parsing, id cleaning,
                  segment rule, percentages).
* ``operators`` – DataFrame-in / DataFrame-out report logic (totals, trends, credits,
                  engagement, activity, data quality, approximate and model-based reports).
* ``plans``     – runnable jobs taking ``(spark, data_dir)``: they load the tables of a data
                  folder and compose operators into one report.
* ``streaming`` – Structured Streaming jobs that keep the report table and running
                  aggregates current as files arrive.
"""

__version__ = "0.1.0"
