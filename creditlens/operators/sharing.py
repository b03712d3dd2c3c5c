"""Report rows that can be shared without revealing who the users are."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pseudonymized_reports(clean: DataFrame, key: bytes) -> DataFrame:
    """The report rows with a keyed hash (HMAC-SHA-256) in place of the userid, and without
    profile, source file and ingest time.

    The same key gives the same pseudonyms in every run. It travels inside the function, so that
    neither query plans nor Spark's logs show it.
    """
    if not key:
        raise ValueError("the key of the pseudonyms is empty")

    @F.pandas_udf("string")
    def pseudonym(userid: pd.Series) -> pd.Series:
        known = {u: hmac.digest(key, u.encode(), "sha256").hex() for u in userid.dropna().unique()}
        return userid.map(known).astype(object).where(userid.notna(), None)

    return clean.select("date", pseudonym("userid").alias("pseudonym"), "client_type", "chat_conversations", "credits_used",
                        "total_messages", "subscription_tier", "overage_enabled", "overage_credits_used", "overage_cap")
