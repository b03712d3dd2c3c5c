"""Writing finished reports to folders as CSV with a header."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def export_report(report: DataFrame, path: str, fmt: str = "csv") -> None:
    """Replaces the folder's content with the report: CSV with one header line, NULL as an
    empty field, ISO dates. Any Spark file format can be chosen with ``fmt``."""
    writer = report.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=True, dateFormat="yyyy-MM-dd", escape='"',
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.save(path)


def read_report(spark: SparkSession, path: str, report_schema: StructType, fmt: str = "csv") -> DataFrame:
    """Reads an exported report back with its schema (no inference)."""
    reader = spark.read.schema(report_schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, dateFormat="yyyy-MM-dd", escape='"', multiLine=True,
                                enforceSchema=False)
    return reader.load(path)


class ExportMismatch(AssertionError):
    """The exported folder does not read back as the report's rows."""


def export_and_verify(report: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Exports the report, reads it back and checks that both hold the same rows as
    multisets (a distributed ``exceptAll`` in both directions). Returns the read-back rows."""
    report = report.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        export_report(report, path, fmt)
        back = read_report(report.sparkSession, path, report.schema, fmt)
        missing = report.exceptAll(back).limit(1).count()
        extra = back.exceptAll(report).limit(1).count()
    finally:
        report.unpersist()
    if missing or extra:
        raise ExportMismatch(f"export to {path} does not round-trip")
    return back
