"""Typing and cleaning report rows, and measuring the dirt in them.

``clean_usage_reports`` is the single shared input of all usage reports: it types every value
once with the strict reading and keeps every row (repeated rows add up in reports, as they do
in the delivered data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.parse import (
    clean_userid, finite_double, lenient_double, lenient_long, month_of, parse_report_date,
    strict_int,
)
from creditlens.sources.tables import CLEAN_REPORT_SCHEMA, REPORT_COLUMNS

INT_COLUMNS = ["chat_conversations", "total_messages"]
DOUBLE_COLUMNS = ["credits_used", "overage_credits_used", "overage_cap"]
TEXT_COLUMNS = ["client_type", "subscription_tier", "overage_enabled", "profileid"]


def clean_report_columns(raw: DataFrame) -> list:
    """Cleaning expressions for the eleven report columns plus ``month``."""
    date = parse_report_date(F.col("date"))
    return [
        date.alias("date"),
        month_of(date).alias("month"),
        clean_userid("userid").alias("userid"),
        F.col("client_type"),
        strict_int("chat_conversations").alias("chat_conversations"),
        finite_double("credits_used").alias("credits_used"),
        strict_int("total_messages").alias("total_messages"),
        F.col("subscription_tier"),
        F.col("overage_enabled"),
        finite_double("overage_credits_used").alias("overage_credits_used"),
        finite_double("overage_cap").alias("overage_cap"),
        F.col("profileid"),
    ]


def clean_usage_reports(raw: DataFrame) -> DataFrame:
    """One typed row per raw report row.

    userid loses its quotes (store prefix kept); the date is parsed as ``yyyy-M-d`` and its
    month derived; counts must be sign-and-digits text within int range and credits finite
    decimal text, else NULL. Text columns, ``source_file`` and ``ingested_at`` pass unchanged.
    """
    extra = []
    for name in ("source_file", "ingested_at"):
        if name in raw.columns:
            extra.append(F.col(name))
        else:
            extra.append(F.lit(None).cast(CLEAN_REPORT_SCHEMA[name].dataType).alias(name))
    return raw.select(*clean_report_columns(raw), *extra)


def fill_missing_metrics(raw: DataFrame, default: int = 0) -> DataFrame:
    """Lenient reading of the eleven report columns, for display of single values.

    Counts become any finite number truncated toward zero (``12.7`` → 12) if it fits 64 bits,
    credits any finite number; everything else becomes ``default``. Report sums must not use
    this: they use the strict reading of :func:`clean_usage_reports`.
    """
    cols = []
    for c in REPORT_COLUMNS:
        if c in INT_COLUMNS:
            cols.append(lenient_long(c, default).alias(c))
        elif c in DOUBLE_COLUMNS:
            cols.append(lenient_double(c, float(default)).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def dedupe_usage_reports(clean: DataFrame) -> DataFrame:
    """One row per distinct eleven-value report tuple (NULLs equal), keeping the file and crawl
    time of its earliest copy and the number of copies.

    A plain grouping: partial aggregation collapses the copies of a hot tuple on the map side,
    so a heavily redelivered file does not load one task.
    """
    first = F.min(F.struct("ingested_at", "source_file"))
    return (clean.groupBy(*REPORT_COLUMNS)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(*REPORT_COLUMNS, F.col("_first.source_file").alias("source_file"),
                    F.col("_first.ingested_at").alias("ingested_at"), "copies"))


def duplicate_report_rows(clean: DataFrame) -> DataFrame:
    """Per report day: rows, distinct report tuples, extra copies and the messages they add."""
    tuples = (clean.groupBy(*REPORT_COLUMNS)
              .agg(F.count(F.lit(1)).alias("copies")))
    return (tuples.groupBy("date")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.coalesce(F.sum((F.col("copies") - 1) * F.coalesce(F.col("total_messages"), F.lit(0))),
                            F.lit(0)).cast("long").alias("messages_in_extra_copies"))
            .select("date", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
                    "messages_in_extra_copies"))


def data_quality_report(raw: DataFrame) -> DataFrame:
    """Per report column: NULL cells, blank cells, non-blank cells the strict reading rejects,
    and cells carrying quotes (userid only).

    One pass over the data: a single global aggregation of conditional counts, then an
    unpivot of its one row into one row per column.
    """
    aggs = []
    for c in REPORT_COLUMNS:
        v = F.col(c)
        blank = v.isNotNull() & (F.trim(v) == "")
        filled = v.isNotNull() & (F.trim(v) != "")
        if c in INT_COLUMNS:
            bad = filled & strict_int(v).isNull()
        elif c in DOUBLE_COLUMNS:
            bad = filled & finite_double(v).isNull()
        elif c == "date":
            bad = v.isNotNull() & parse_report_date(v).isNull()
        else:
            bad = F.lit(False)
        quoted = (v.contains("'") | v.contains('"')) if c == "userid" else F.lit(False)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null_values"),
            F.count_if(blank).alias(f"{c}__blank_values"),
            F.count_if(bad).alias(f"{c}__unparsable_values"),
            F.count_if(F.coalesce(quoted, F.lit(False))).alias(f"{c}__quoted_values"),
        ]
    counts = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__null_values").alias("null_values"),
                 F.col(f"{c}__blank_values").alias("blank_values"),
                 F.col(f"{c}__unparsable_values").alias("unparsable_values"),
                 F.col(f"{c}__quoted_values").alias("quoted_values"))
        for c in REPORT_COLUMNS]))
    return counts.select(rows.alias("r")).select("r.*")


def userid_spelling_variants(raw: DataFrame) -> DataFrame:
    """Cleaned ids that arrive in two or more raw spellings, with the spellings and row count."""
    return (raw.where(F.col("userid").isNotNull())
            .groupBy(clean_userid("userid").alias("userid"))
            .agg(F.array_sort(F.collect_set("userid")).alias("spellings"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("spellings") >= 2))


class UnparsableReportDay(ValueError):
    """A report row carries a day that is not a real ``yyyy-M-d`` date."""


def require_report_days(raw: DataFrame) -> DataFrame:
    """Fails when any non-NULL report day does not parse, naming one offending value; returns
    ``raw`` unchanged otherwise. For pipelines that must stop on a malformed delivery instead
    of counting it in :func:`data_quality_report` (the reports themselves read such days as
    NULL). The check reads only the ``date`` column and stops at the first bad value."""
    bad = (raw.where(F.col("date").isNotNull() & parse_report_date(F.col("date")).isNull())
           .select("date").limit(1).collect())
    if bad:
        raise UnparsableReportDay(f"unparsable report day {bad[0][0]!r}")
    return raw
