"""Choosing the current report row per (day, user, client, profile).

Newer deliveries replace older ones: the row with the latest ``ingested_at`` wins, then the one
from the greatest ``source_file``, then the largest ``total_messages`` and ``credits_used``,
then the smallest remaining values in column order (NULLs lowest).

This is a first-row-per-key window. Spark plans the ``row_number() = 1`` filter as a group
limit that also runs before the shuffle, so every map task keeps only its best row per key:
a key with a huge number of rows (a shared automation user, a file delivered many times)
leaves each task as one row, and the shuffle carries at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.tables import CLEAN_REPORT_SCHEMA

KEY = ["date", "userid", "client_type", "profileid"]
NEWEST_FIRST = ["ingested_at", "source_file", "total_messages", "credits_used"]
SMALLEST_FIRST = ["chat_conversations", "subscription_tier", "overage_enabled",
                  "overage_credits_used", "overage_cap"]

UPSERT_COLUMNS = ["date", "userid", "client_type", "profileid", "chat_conversations", "credits_used",
                  "total_messages", "subscription_tier", "overage_enabled", "overage_credits_used",
                  "overage_cap", "source_file", "ingested_at"]
UPSERT_SCHEMA = T.StructType([CLEAN_REPORT_SCHEMA[c] for c in UPSERT_COLUMNS])


def current_rows(rows: DataFrame) -> DataFrame:
    """One row per key, chosen as described in the module docstring."""
    priority = ([F.desc_nulls_last(c) for c in NEWEST_FIRST]
                + [F.asc_nulls_first(c) for c in SMALLEST_FIRST])
    first = F.row_number().over(Window.partitionBy(*KEY).orderBy(*priority))
    return (rows.select(*UPSERT_COLUMNS).withColumn("_rank", first)
            .where(F.col("_rank") == 1).drop("_rank"))
