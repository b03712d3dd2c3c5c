"""Which daily report files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.parse import parse_report_date


def report_delivery_gaps(paths: DataFrame) -> DataFrame:
    """Per (account, region): the runs of days without any report file, from its own first file
    day to the latest file day of any account.

    ``paths`` has one column, ``path``, laid out as ``logs/account/user_report/region/yyyy/MM/dd/file``;
    paths without these parts are left out.
    """
    parts = F.split("path", "/")
    day = parse_report_date(F.concat_ws("-", F.get(parts, 4), F.get(parts, 5), F.get(parts, 6)))
    days = (paths.select(F.get(parts, 1).alias("account"), F.get(parts, 3).alias("region"), day.alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    after_last = F.date_add(days.agg(F.max("day")).scalar(), 1)
    following = F.lead("day").over(Window.partitionBy("account", "region").orderBy("day"))
    return (days.withColumn("next_day", F.coalesce(following, after_last))
            .select("account", "region", F.date_add("day", 1).alias("gap_start"), F.date_sub("next_day", 1).alias("gap_end"))
            .where("gap_end >= gap_start")
            .withColumn("days", F.datediff("gap_end", "gap_start") + 1))
