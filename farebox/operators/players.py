"""Player profile rollups.

Profiles are copied from a connector and may be fetched more than once; a
fetch at one time is one snapshot, so rows equal in ``player_id`` and
``fetched_at`` are exact copies.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.datetimes import Moment, ts_literal


def player_stats(players: DataFrame) -> DataFrame:
    """Rows per display name, compared exactly; NULL names form one group."""
    return players.groupBy("name").agg(F.count(F.lit(1)).alias("player_count"))


def latest_profiles(players: DataFrame) -> DataFrame:
    """The most recent fetch of each player; copies of a fetch collapse.

    ``row_number() = 1`` lets Spark keep one row per player in each map task
    before the shuffle, so a player fetched very often cannot swamp a task.
    """
    w = Window.partitionBy("player_id").orderBy(F.col("fetched_at").desc_nulls_last())
    return players.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


#: Columns whose change starts a new version of a profile; ``last_online`` moves with every visit.
VERSIONED = ["username", "name", "title", "country", "followers", "status", "is_streamer", "joined", "bio"]


def profile_history(players: DataFrame) -> DataFrame:
    """Every version of each profile with the time it held, ``[valid_from, valid_to)``.

    Consecutive fetches with equal columns form one version, NULLs being equal; the latest
    version has no ``valid_to``.  Fetches are first merged within each month, so a player
    fetched very often is spread over tasks and later brings only few rows to one.
    """
    values = F.struct(*VERSIONED)

    def changes(fetches: DataFrame, *group) -> DataFrame:
        in_order = Window.partitionBy(*group).orderBy("fetched_at")
        marked = fetches.withColumn("is_change", ~values.eqNullSafe(F.lag(values).over(in_order)))
        return marked.where("is_change").drop("is_change")

    fetches = players.select("player_id", "fetched_at", *VERSIONED)
    versions = changes(changes(fetches, "player_id", F.trunc("fetched_at", "month")), "player_id")
    until = F.lead("fetched_at").over(Window.partitionBy("player_id").orderBy("fetched_at"))
    return versions.select("player_id", F.col("fetched_at").alias("valid_from"), until.alias("valid_to"), *VERSIONED)


def _normalise_name(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(T.StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space trimmed, full Unicode lower case.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF; grouping and counting stay in the JVM.
    """
    return names.map(_normalise_name, na_action="ignore")


def name_counts_normalised(players: DataFrame) -> DataFrame:
    """Distinct players per normalised name; NULL and empty names left out."""
    keyed = players.select(normalised_name(F.col("name")).alias("name_key"), "player_id")
    return (
        keyed.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
        .groupBy("name_key")
        .agg(F.count_distinct("player_id").alias("player_count"))
    )


def activity_summary(latest: DataFrame, active_since: Moment) -> DataFrame:
    """Player counts per country and status from each player's latest profile."""
    return latest.groupBy("country", "status").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("title").isNotNull()).alias("titled_players"),
        F.count_if(F.col("is_streamer")).alias("streamers"),
        F.count_if(F.col("last_online") >= ts_literal(active_since)).alias("active_last_30d"),
        F.sum("followers").cast("long").alias("total_followers"),
    )
