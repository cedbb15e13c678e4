"""Views across both study arms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_PROTOCOL, StudyProtocol
from cohortlens.operators.accounts import gamified_account_ok, traditional_account_ok


def exclude_test_accounts(gameplay_raw: DataFrame, sessions_raw: DataFrame, protocol: StudyProtocol = DEFAULT_PROTOCOL) -> DataFrame:
    """Activity rows of real participants from both arms: ``arm, id, ref``
    (``ref`` is the sheet row for gameplay, null for portal sessions)."""
    g = gameplay_raw.filter(
        gamified_account_ok(F.col("referral_id"), protocol.gamified_exclude_ids, protocol.gamified_exclude_substring)
    ).select(F.lit("gamified").alias("arm"), F.col("referral_id").alias("id"), F.col("sheet_row").cast("long").alias("ref"))
    t = sessions_raw.filter(traditional_account_ok(F.col("subject_id"), protocol.traditional_exclude_pattern)).select(
        F.lit("traditional").alias("arm"), F.col("subject_id").alias("id"), F.lit(None).cast("long").alias("ref")
    )
    return g.unionByName(t)


def behind_all_arms(gamified_status: DataFrame, traditional: DataFrame) -> DataFrame:
    """Participants behind in either arm, each judged by its own arm's rules."""
    g = gamified_status.filter(F.col("status").startswith("Behind by")).select(
        F.lit("gamified").alias("arm"),
        "id",
        F.col("current_week").cast("long").alias("current_week"),
        F.col("total_sessions_completed").cast("double").alias("completed"),
        F.col("expected").cast("long").alias("expected"),
        "status",
    )
    t = traditional.filter(F.col("sessions_behind") > 0).select(
        F.lit("traditional").alias("arm"),
        "id",
        F.col("current_week").cast("long").alias("current_week"),
        F.col("total_sessions").cast("double").alias("completed"),
        F.col("expected_sessions").cast("long").alias("expected"),
        "status",
    )
    return g.unionByName(t)
