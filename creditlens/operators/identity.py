"""User identity: the current directory entry per user and the display name of every id.

Report ids may carry a store prefix (``{store}.{guid}``); the directory is keyed by the part
after the first dot. A name is the first non-empty of the entry's user name, display name and
first email; with no entry or no usable value the cleaned id itself is shown.

The directory grows with the number of users, so it is joined, never collected, and never
forced into a broadcast: adaptive execution broadcasts it at run time when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.parse import lookup_id

DIRECTORY_COLUMNS = ["user_id", "user_name", "display_name", "emails", "updated_at"]


def latest_directory(directory: DataFrame) -> DataFrame:
    """One entry per ``user_id``: the latest ``updated_at``; ties by smallest user name, then
    display name, then emails element-wise (NULLs last), plus the number of versions seen.

    A single ``min_by`` aggregation, so a user id with many versions is reduced on the map side.
    """
    order = F.struct(
        (-F.unix_micros("updated_at")).alias("newest"),
        F.col("user_name").isNull().alias("n1"), F.col("user_name").alias("k1"),
        F.col("display_name").isNull().alias("n2"), F.col("display_name").alias("k2"),
        F.col("emails").isNull().alias("n3"), F.col("emails").alias("k3"))
    entry = F.struct(*DIRECTORY_COLUMNS)
    return (directory.groupBy("user_id")
            .agg(F.min_by(entry, order).alias("e"), F.count(F.lit(1)).alias("versions"))
            .select(*[F.col(f"e.{c}").alias(c) for c in DIRECTORY_COLUMNS], "versions"))


def _first_usable_name() -> F.Column:
    return F.coalesce(F.nullif(F.col("user_name"), F.lit("")),
                      F.nullif(F.col("display_name"), F.lit("")),
                      F.nullif(F.get(F.col("emails"), 0), F.lit("")))


def directory_names(directory: DataFrame) -> DataFrame:
    """``user_id`` → first usable name (NULL when none) of the current entry."""
    return latest_directory(directory).select(
        F.col("user_id").alias("_dir_id"), _first_usable_name().alias("_dir_name"))


def with_usernames(df: DataFrame, directory: DataFrame | None, id_col: str = "userid",
                   name_col: str = "username") -> DataFrame:
    """Adds ``username`` for ``id_col`` with a left join on the id's lookup key.

    The directory side holds one row per key, so the row count of ``df`` is preserved. With no
    directory every id is its own name.
    """
    if directory is None:
        return df.withColumn(name_col, F.col(id_col))
    names = directory_names(directory)
    joined = df.join(names, lookup_id(df[id_col]) == names["_dir_id"], "left")
    return joined.withColumn(name_col, F.coalesce(F.col("_dir_name"), F.col(id_col))) \
        .drop("_dir_id", "_dir_name")


def resolve_usernames(clean: DataFrame, directory: DataFrame | None) -> DataFrame:
    """One row per distinct cleaned userid (NULL included): its lookup key and display name."""
    ids = clean.select("userid").distinct()
    named = with_usernames(ids, directory)
    return named.select("userid", lookup_id(F.col("userid")).alias("lookup_id"), "username")


def directory_coverage(clean: DataFrame, directory: DataFrame) -> DataFrame:
    """How many reporting ids have a named entry, an unnamed entry or none, and how many
    directory entries never report. All four statuses are always present."""
    ids = (clean.where(F.col("userid").isNotNull()).select("userid").distinct()
           .select(lookup_id(F.col("userid")).alias("lookup_id")))
    current = latest_directory(directory).select(
        "user_id", _first_usable_name().isNotNull().alias("named"))
    matched = ids.join(current, ids["lookup_id"] == current["user_id"], "left")
    reporting = matched.agg(
        F.count_if(F.col("user_id").isNotNull() & F.col("named")).alias("matched_named"),
        F.count_if(F.col("user_id").isNotNull() & ~F.col("named")).alias("matched_unnamed"),
        F.count_if(F.col("user_id").isNull()).alias("missing"))
    reporting = reporting.select(F.explode(F.array(
        F.struct(F.lit("matched_named").alias("status"), F.col("matched_named").alias("ids")),
        F.struct(F.lit("matched_unnamed").alias("status"), F.col("matched_unnamed").alias("ids")),
        F.struct(F.lit("missing").alias("status"), F.col("missing").alias("ids")))).alias("r")) \
        .select("r.*")
    never = (current.join(ids, current["user_id"] == ids["lookup_id"], "left_anti")
             .agg(F.count(F.lit(1)).alias("ids"))
             .select(F.lit("never_reporting").alias("status"), "ids"))
    return reporting.unionByName(never)


def shared_username_collisions(clean: DataFrame, directory: DataFrame | None) -> DataFrame:
    """Names held by two or more distinct non-NULL ids, with the sorted ids; such ids merge in
    any report keyed by name."""
    names = resolve_usernames(clean.where(F.col("userid").isNotNull()), directory)
    return (names.groupBy("username")
            .agg(F.count(F.lit(1)).alias("ids"), F.array_sort(F.collect_list("userid")).alias("userids"))
            .where(F.col("ids") >= 2))
