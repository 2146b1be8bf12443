"""Staged trips: filtered, deduplicated and enriched raw trips of one window.

Order of work: the window and validity filters run first (pushed into the
scan), then deduplication (one shuffle on the trip key), then the four lookup
joins, which are broadcast and so stay inside the same stage.  Deduplicating
before joining is equivalent to the reverse because every lookup key is
unique, and it joins fewer rows.

An invalid newer copy of a trip never displaces a valid older one, because
the validity filter runs before deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.datetimes import Moment, duration_minutes
from farebox.operators.clean import in_window, valid_trips
from farebox.operators.dedup import keep_latest
from farebox.operators.enrich import Lookups, enrich
from farebox.schema import STAGED_COLUMNS


def stage_trips(raw: DataFrame, lookups: Lookups, start: Moment, end: Moment) -> DataFrame:
    """Staged trips with pickup in ``[start, end)``, 23 columns."""
    latest = keep_latest(valid_trips(in_window(raw, "pickup_datetime", start, end)))
    return staged_columns(enrich(latest, lookups))


def staged_columns(enriched: DataFrame) -> DataFrame:
    """Project an enriched raw trip onto the staged columns, adding duration."""
    with_duration = enriched.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    )
    return with_duration.select(*[F.col(c) for c in STAGED_COLUMNS])
