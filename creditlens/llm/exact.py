"""Groups of equal documents.

Texts are equal when they are identical after lower-casing A to Z. Every task first combines
its own equal texts, then equal texts meet under their digest and a salt, and last the winners
of all salts meet. Each of these steps groups by the full text beside its digest. The salt
spreads the copies of a very common text, so that no task receives all of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.text import free_name, read_table, written


def fold_case(text: Column) -> Column:
    """The text with A to Z in lower case and all else unchanged; a null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # lower() is faster and safe there
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _text_sha256(text: Column) -> Column:
    return F.sha2(fold_case(text).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 16, digest_chars: int = 64) -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, ``keep_id`` (the largest id among
    equal texts, whose row stays), ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256``.

    A null text is an empty one. Rows that repeat an id and a text count towards the group and
    are marked alike. Null ids never win against others; if a group has no other ids, its
    ``keep_id`` is null and its rows are marked kept. An empty table gives an empty result.
    Other columns of ``docs`` are not read. ``digest_chars`` is how much of the SHA-256 serves
    as grouping digest; different texts under one digest stay apart at any length.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), fold_case(F.col(text_col)).alias("body"))
    rows = rows.withColumn("text_sha256", F.sha2(F.col("body").cast("binary"), 256))
    rows = rows.withColumn("digest", F.substring("text_sha256", 1, digest_chars))
    salted = rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "body") \
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    texts = salted.groupBy("digest", "body") \
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = written(
        texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"),
                                    F.sum("group_size").alias("group_size")), "exact-groups")
    found = rows.drop("body").join(groups.where("texts = 1").drop("texts"), "digest")
    shared = groups.where("texts > 1").select("digest")
    if not shared.isEmpty():  # different texts under one digest: tell them apart by content
        found = found.unionByName(
            rows.join(shared, "digest", "left_semi").join(texts, ["digest", "body"]).drop("body"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: that with the largest id, with all its columns.

    Of rows that repeat both id and text, one stays.
    """
    key = free_name(docs, "_text_key")

    def row_key(row_id: Column, digest: Column) -> Column:
        return F.concat_ws(":", digest, row_id.cast("string"))

    kept = exact_duplicates(docs, id_col, text_col).where("kept") \
        .select(row_key(F.col("doc_id"), F.col("text_sha256")).alias(key))
    return docs.withColumn(key, row_key(F.col(id_col), _text_sha256(F.col(text_col)))) \
        .join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
