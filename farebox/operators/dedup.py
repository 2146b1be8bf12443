"""Keep the latest extraction of each trip.

Trips have no id; a trip is identified by the five-column ``DEDUP_KEY``.  The
winner of a key is the row with the latest ``extracted_at``, ties broken by the
remaining raw columns ascending with NULLs last, so the result is the same
under any partitioning.

Plan shape: ``row_number() = 1`` over the key lets Spark put a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key.  A key holding a large share of all rows (one trip copied many
times) therefore cannot swamp a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.schema import DEDUP_KEY, RAW_COLUMNS


def latest_first_order(columns: list[str], time_column: str = "extracted_at") -> list[Column]:
    """Newest ``time_column`` first, then the other columns ascending, NULLs last."""
    order = [F.col(time_column).desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in columns if c != time_column]
    return order


def keep_latest(
    df: DataFrame,
    key: list[str] = DEDUP_KEY,
    time_column: str = "extracted_at",
    tie_columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``key`` value: the latest by ``time_column``, fixed ties."""
    if tie_columns is None:
        tie_columns = [c for c in RAW_COLUMNS if c in df.columns and c not in key]
    w = Window.partitionBy(*key).orderBy(*latest_first_order(tie_columns, time_column))
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
