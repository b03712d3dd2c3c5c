"""Job: a copy of the report history without user ids."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import sharing as ops
from creditlens.plans.base import clean_reports
from creditlens.session import new_work_dir


def pseudonymized_reports(spark: SparkSession, data_dir: str, key: bytes | None = None, output: str | None = None) -> DataFrame:
    """Writes the copy as a table and returns it. Pass the same secret ``key`` again to make later
    copies fit together; without one, a random key serves this copy alone."""
    output = output or new_work_dir(spark, "pseudonymized-reports")
    ops.pseudonymized_reports(clean_reports(spark, data_dir), key or secrets.token_bytes(32)).write.parquet(output)
    return spark.read.parquet(output)
