"""Small document rows, made up for the tests, with the cases that break text jobs."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, digest string, salt int, size long, key string, bits long"


def sentence(seed: int, words: int) -> str:
    drawn = random.Random(seed)
    return " ".join("".join(drawn.choice("abcdefgéß") for _ in range(drawn.randint(2, 7))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None, str | None]]:
    """Ids, texts and sources: nulls, no words, very long texts, ties, near copies, passages
    shared by documents and within one, repeated rows."""
    base, passage = sentence(1, 120), sentence(2, 40)
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n\v\f\r ", None), (4, base, "a"), (5, base.upper(), "b"),
            (6, base, "b"), (7, base + " more", "c"), (8, base.replace(" ", "\n", 5), "c"), (9, "É", "c"), (10, "é", "c"),
            (11, sentence(3, 30) + " " + passage + " " + sentence(4, 25), "d"), (12, passage + " " + sentence(5, 50), "d"),
            (13, sentence(6, 20) + " " + passage + " x " + passage, None), (14, "word " * 5000, "a"),
            (15, sentence(7, 30_000), "a"), (16, "no\xa0break  <|endoftext|> \x1c 中文。", "b"), (None, "without id", "b"),
            (17, sentence(8, 60), "e"), (17, sentence(8, 60), "e")]
    return rows + [(i, sentence(i, 5 + i % 90), "abcdef"[i % 6]) for i in range(100, 220)]


def documents(spark: SparkSession, rows=None) -> DataFrame:
    """The rows with extra columns whose names the operators might use inside."""
    rows = odd_texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en", s, "x", 1, 2, "k", 3) for i, t, s in rows], SCHEMA).repartition(3)
