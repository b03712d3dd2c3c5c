"""Delivered report files, line by line: header binding, validation and quarantine.

A delivered file is a CSV whose first line is its header. Headers drift: columns get swapped,
dropped, added or renamed in mixed case, so fields are bound by header name, never by position.

The line table has one row per physical line (``file_path``, ``line_no``, ``line``,
``delivered_at``). Parsing joins every data line with the header of its file (one small row
per file) and then works row by row with native expressions: no file is ever gathered into one
task or one Python call, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.parse import parse_report_date
from creditlens.operators.clean import clean_report_columns
from creditlens.sources.tables import REPORT_COLUMNS, REPORT_LINES_SCHEMA

CANONICAL_HEADER = ",".join(REPORT_COLUMNS)

# Rejection reasons, checked in this order.
BLANK, FIELD_COUNT, BAD_DATE = "blank", "field_count", "bad_date"

# Header tables hold one small row per file; above this many files they are shuffled instead
# of broadcast.
MAX_BROADCAST_FILES = 100_000


def _strip_cr(c: Column) -> Column:
    """Drops one carriage return at the very end of a line."""
    return F.regexp_replace(c, "\r\\z", "")


def _canonical_array() -> Column:
    return F.array(*[F.lit(c) for c in REPORT_COLUMNS])


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text (carriage return dropped, case kept) and its field names
    lower-cased and trimmed."""
    header = _strip_cr(F.col("line"))
    # One header per path, even if a batch holds the same path twice (the latest delivery wins).
    first_lines = (lines.where(F.col("line_no") == 1)
                   .groupBy("file_path").agg(F.max_by(header, F.struct("delivered_at", header)).alias("header")))
    return with_field_names(first_lines)


def with_field_names(headers: DataFrame) -> DataFrame:
    """``headers`` with ``columns``, the field names in each ``header``."""
    return headers.withColumn("columns", F.transform(F.split("header", ",", -1), lambda x: F.lower(F.trim(x))))


def _with_headers(lines: DataFrame, headers: DataFrame | None) -> DataFrame:
    from creditlens.sources.join import join_dimension

    data = lines.where(F.col("line_no") > 1)
    headers = (file_headers(lines) if headers is None else headers).select(F.col("file_path").alias("_hdr_path"), "columns")
    return join_dimension(data, headers, data["file_path"] == headers["_hdr_path"], "left",
                          max_rows=MAX_BROADCAST_FILES).drop("_hdr_path")


def _unquote(field: Column) -> Column:
    """A field wholly wrapped in double quotes loses them; an empty field is NULL."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    value = F.when(quoted, F.substr(field, F.lit(2), F.length(field) - 2)).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every data line (``line_no > 1``) with its fields bound by header name and a
    ``reason`` (NULL for a valid line, else blank, field_count or bad_date). ``headers``, as
    ``file_headers`` gives them, are those of ``lines`` unless given.

    The work is split over successive projections (line text, then fields, then raw values,
    then unquoted values) so that each intermediate is computed once per line rather than
    once per output column.
    """
    base = ["file_path", "line_no", "line", "delivered_at"]
    rows = _with_headers(lines, headers).select(*base, "columns", _strip_cr(F.col("line")).alias("_text"))
    rows = rows.select(*base, "columns", F.trim("_text").alias("_trimmed"),
                       F.split("_text", ",", -1).alias("_fields"))
    positions = {c: F.array_position(F.col("columns"), F.lit(c)).cast("int") for c in REPORT_COLUMNS}
    rows = rows.select(
        *base, "_trimmed", F.size("_fields").alias("_n_fields"), F.size("columns").alias("_n_header"),
        *[F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)).alias(f"_raw_{c}")
          for c, pos in positions.items()])
    rows = rows.select(*base, "_trimmed", "_n_fields", "_n_header",
                       *[_unquote(F.col(f"_raw_{c}")).alias(c) for c in REPORT_COLUMNS])
    reason = (F.when(F.col("_trimmed") == "", F.lit(BLANK))
              .when(F.col("_n_header").isNull() | (F.col("_n_fields") != F.col("_n_header")),
                    F.lit(FIELD_COUNT))
              .when(parse_report_date(F.col("date")).isNull(), F.lit(BAD_DATE)))
    return rows.withColumn("reason", reason).drop("_trimmed", "_n_fields", "_n_header")


def valid_rows_from(classified: DataFrame) -> DataFrame:
    """Typed, cleaned report rows of the valid lines of :func:`classify_lines`' output."""
    valid = classified.where(F.col("reason").isNull())
    cleaned = clean_report_columns(valid)
    return valid.select(*cleaned, F.col("file_path").alias("source_file"),
                        F.col("delivered_at").alias("ingested_at"))


def quarantine_from(classified: DataFrame) -> DataFrame:
    """The rejected lines of :func:`classify_lines`' output with their reasons."""
    return classified.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def ingest_report_files(lines: DataFrame) -> DataFrame:
    """Typed, cleaned report rows from every valid data line; columns absent from a header are
    NULL and extra columns are dropped. Repeated lines stay."""
    return valid_rows_from(classify_lines(lines))


def quarantine_report_lines(lines: DataFrame) -> DataFrame:
    """Every rejected data line with its raw text and the reason."""
    return quarantine_from(classify_lines(lines))


def file_manifest(lines: DataFrame) -> DataFrame:
    """One row per delivered file: report day and account from its path, delivery time, data,
    valid and rejected line counts, and whether its header is exactly the canonical one."""
    day = F.regexp_extract("file_path", r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/", 0)
    per_file = (classify_lines(lines).groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("data_lines"),
                     F.count_if(F.col("reason").isNull()).alias("valid_lines"),
                     F.count_if(F.col("reason").isNotNull()).alias("rejected_lines")))
    files = (lines.groupBy("file_path").agg(F.max("delivered_at").alias("delivered_at"))
             .join(file_headers(lines).select("file_path", "header"), "file_path", "left")
             .join(per_file, "file_path", "left"))
    report_day = F.try_to_date(F.regexp_replace(day, "/", ""), "yyyyMMdd")
    return files.select(
        "file_path",
        report_day.alias("report_day"),
        F.get(F.split("file_path", "/"), 1).alias("account"),
        "delivered_at",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("valid_lines", F.lit(0)).cast("long").alias("valid_lines"),
        F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
        F.coalesce(F.col("header") == F.lit(CANONICAL_HEADER), F.lit(False)).alias("header_canonical"))


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Per distinct header text: its columns, the canonical columns it lacks, the extra ones,
    whether the canonical ones it has are out of order, and how many files and data lines use
    it."""
    canon = _canonical_array()
    per_file = lines.groupBy("file_path").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    by_header = (file_headers(lines).join(per_file, "file_path", "left")
                 .groupBy("header", "columns")
                 .agg(F.count(F.lit(1)).alias("files"),
                      F.coalesce(F.sum("data_lines"), F.lit(0)).cast("long").alias("data_lines")))
    cols = F.col("columns")
    present_in_file_order = F.filter(cols, lambda x: F.array_contains(canon, x))
    present_in_canonical_order = F.filter(canon, lambda c: F.array_contains(cols, c))
    return by_header.select(
        "header", "columns",
        F.filter(canon, lambda c: ~F.array_contains(cols, c)).alias("missing"),
        F.filter(cols, lambda x: ~F.array_contains(canon, x)).alias("extra"),
        (present_in_file_order != present_in_canonical_order).alias("reordered"),
        "files", "data_lines")


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The line table of raw CSV files under ``path`` (any nesting): one row per physical line
    with its 1-based number and the file's modification time as delivery time.

    Each file is read whole and split into numbered lines, which bounds a task by the size of
    one delivered file (daily report files are small); the lines are then parsed by
    :func:`ingest_report_files` like any other line table.
    """
    files = (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("delivered_at"),
                     F.split(F.col("value"), "\n", -1).alias("_lines")))
    numbered = files.select("file_path", "delivered_at", F.size("_lines").alias("_n"),
                            F.posexplode("_lines").alias("_i", "line"))
    # A final newline leaves an empty element after the last line; it is not a line.
    trailing = (F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")
    return (numbered.where(~trailing)
            .select("file_path", (F.col("_i") + 1).cast("int").alias("line_no"), "line",
                    F.col("delivered_at").cast(T.TimestampType()).alias("delivered_at"))
            .select(*REPORT_LINES_SCHEMA.fieldNames()))
