"""Choosing the report table from a table catalog and scanning it.

The catalog lists tables per database with their storage location. The configured table name
wins (even when it is not catalogued yet); otherwise the database's first table by name in
code-point order is used; a database without tables is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.tables import REPORT_COLUMNS

# Default catalog coordinates of the report table.
DEFAULT_DATABASE = "usage_reports_db"
DEFAULT_TABLE = "user_report"

RESOLVED_SCHEMA = T.StructType([
    T.StructField("database_name", T.StringType(), True),
    T.StructField("table_name", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
])


class NoReportTable(LookupError):
    """The catalog database holds no table to scan."""


def resolve_catalog_table(catalog: DataFrame, database: str, table: str | None = None) -> DataFrame:
    """Exactly one row: the database, the chosen table and its location (NULL when the
    configured table is not catalogued). Names are case-sensitive."""
    spark = catalog.sparkSession
    entries = catalog.where(F.col("database_name") == database)
    if table:
        chosen = spark.createDataFrame([(database, table)], "database_name string, table_name string")
        location = (entries.where(F.col("table_name") == table)
                    .groupBy("table_name").agg(F.max("location").alias("location")))
        return chosen.join(location, "table_name", "left").select(*RESOLVED_SCHEMA.fieldNames())
    # Catalog rows are few per database; only the first name by code point is fetched.
    first = entries.orderBy("table_name", F.asc_nulls_last("location")).select(
        *RESOLVED_SCHEMA.fieldNames()).limit(1).collect()
    if not first:
        raise NoReportTable(f"catalog database '{database}' lists no table; register the report "
                            "table in it or pass a table name")
    return spark.createDataFrame(first, RESOLVED_SCHEMA)


def scan_catalogued_reports(catalog: DataFrame, store: DataFrame, database: str = DEFAULT_DATABASE,
                            table: str | None = DEFAULT_TABLE) -> DataFrame:
    """All rows of ``store``, the chosen table's data, as raw text. A database without any
    catalogued table is an error, even with a configured table name."""
    if not catalog.where(F.col("database_name") == database).limit(1).collect():
        raise NoReportTable(f"no tables found in catalog database '{database}'")
    return store.select(*REPORT_COLUMNS)


def resolve_session_table(spark: SparkSession, database: str, table: str | None = None) -> str:
    """The same choice over the session catalog: the configured table, else the database's
    first table by name; returns a qualified name for ``spark.table``."""
    if table:
        return f"{database}.{table}"
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    if not names:
        raise NoReportTable(f"no tables found in catalog database '{database}'")
    return f"{database}.{names[0]}"
