"""Players jobs: copy the landed profiles, count names, check the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import storage
from farebox.functions.datetimes import ts_literal
from farebox.operators import players as ops
from farebox.quality.checks import run_checks
from farebox.quality.suites import player_stats_checks
from farebox.schema import PLAYER_STATS_SCHEMA
from farebox.sinks.tables import replace_table
from farebox.sources.tables import read_player_profiles


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_player_profiles(spark, data_dir)


def copy_profiles(spark: SparkSession, profiles: DataFrame, players_path: str) -> DataFrame:
    """Replace the players table with the landed profiles, unchanged.

    The table keeps the source's own columns and types, and readers get those, whatever an
    earlier copy held.
    """
    replace_table(profiles, players_path)
    return spark.read.parquet(players_path)


def copy_player_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the landed profiles into a players table and read it back."""
    root = storage.new_workspace(spark, "players")
    return copy_profiles(spark, _players(spark, data_dir), f"{root}/players")


def player_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per display name, written as the player stats table and checked."""
    root = storage.new_workspace(spark, "player-stats")
    path = f"{root}/player_stats"
    replace_table(ops.player_stats(_players(spark, data_dir)), path)
    table = storage.read_parquet_or_empty(spark, path, PLAYER_STATS_SCHEMA)
    run_checks(table, player_stats_checks()).collect()
    return table


def refresh_player_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy profiles, rebuild player stats from the copy, report the five checks."""
    root = storage.new_workspace(spark, "player-refresh")
    players = copy_profiles(spark, _players(spark, data_dir), f"{root}/players")
    stats_path = f"{root}/player_stats"
    replace_table(ops.player_stats(players), stats_path)
    stats = storage.read_parquet_or_empty(spark, stats_path, PLAYER_STATS_SCHEMA)
    return run_checks(stats, player_stats_checks())


def player_latest_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent fetch of each player."""
    return ops.latest_profiles(_players(spark, data_dir))


def player_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each player's profile with the time it held."""
    return ops.profile_history(_players(spark, data_dir))


def player_name_counts_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per display name, ignoring case, padding, Unicode form and refetches."""
    return ops.name_counts_normalised(_players(spark, data_dir))


def player_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player counts per country and status from each player's latest profile."""
    latest = ops.latest_profiles(_players(spark, data_dir))
    return ops.activity_summary(latest, dt.datetime(2024, 6, 1))


def replace_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write player stats of early fetches, then replace the table whole with
    player stats over all fetches, and read it back."""
    root = storage.new_workspace(spark, "replace")
    path = f"{root}/player_stats"
    players = _players(spark, data_dir)
    early = players.where(F.col("fetched_at") < ts_literal(dt.datetime(2024, 6, 23)))
    replace_table(ops.player_stats(early), path)
    replace_table(ops.player_stats(players), path)
    return storage.read_parquet_or_empty(spark, path, PLAYER_STATS_SCHEMA)
