"""Audits of the raw extracts: rejections, duplication, corrections, lateness.

Each audit is a chain of aggregations.  Where an audit looks inside a trip
key (its copies and extraction runs), copies are first collapsed by a
``groupBy`` with map-side partial aggregation, so even a key copied into a
large share of all rows reaches the later window as one row per run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.datetimes import Moment, in_time_window
from farebox.functions.money import exact_sum
from farebox.operators.clean import rejection_reason, valid_trips
from farebox.operators.dedup import keep_latest
from farebox.schema import DEDUP_KEY, RAW_COLUMNS

# Upper bounds (inclusive, in days) of the extraction-lag buckets.
LAG_BUCKETS = [("0-3", 3), ("4-7", 7), ("8-30", 30)]
LAST_LAG_BUCKET = "31+"


def rejected_trips(raw: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Raw trips staging would not keep for ``[start, end)``, each with the
    first rule it breaks; repeats kept."""
    return raw.withColumn("reason", rejection_reason(start, end)).where(F.col("reason").isNotNull())


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per extraction date and reason."""
    return rejected.groupBy(F.to_date("extracted_at").alias("extract_date"), "reason").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Per pickup day: raw rows, distinct trip keys, exact repeats and keys
    seen as both yellow and green.

    Exact copies collapse first (group by every column), then keys (group by
    the trip key), then days; each step shrinks the data before the next
    shuffle.
    """
    rows = raw.where(F.col("pickup_datetime").isNotNull())
    distinct_rows = rows.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(*DEDUP_KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.col("taxi_type") == "yellow").alias("has_yellow"),
        F.max(F.col("taxi_type") == "green").alias("has_green"),
    )
    return per_key.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("exact_repeat_rows"),
        F.count_if(F.col("has_yellow") & F.col("has_green")).alias("multi_type_keys"),
    )


def _nulls_last_struct(columns: list[str]) -> Column:
    """A struct whose natural ordering sorts each column ascending, NULLs last."""
    fields = []
    for c in columns:
        fields += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*fields)


def correction_audit(raw: DataFrame) -> DataFrame:
    """Consecutive extractions of a trip whose tip or total changed.

    Per key and extraction time the smallest row (other columns ascending,
    NULLs last) stands for that run; consecutive runs are then compared, a
    NULL differing from any value.
    """
    others = [c for c in RAW_COLUMNS if c not in DEDUP_KEY and c != "extracted_at"]
    per_run = raw.groupBy(*DEDUP_KEY, "extracted_at").agg(F.min(_nulls_last_struct(others)).alias("row"))
    per_run = per_run.select(
        *DEDUP_KEY, "extracted_at",
        F.col("row.tip_amount").alias("tip"), F.col("row.total_amount").alias("total"),
    )
    w = Window.partitionBy(*DEDUP_KEY).orderBy(F.col("extracted_at").asc_nulls_last())
    paired = per_run.select(
        *DEDUP_KEY,
        F.col("extracted_at").alias("second_extracted_at"),
        F.lag("extracted_at").over(w).alias("first_extracted_at"),
        F.lag("tip").over(w).alias("old_tip"),
        F.col("tip").alias("new_tip"),
        F.lag("total").over(w).alias("old_total"),
        F.col("total").alias("new_total"),
        F.row_number().over(w).alias("run_index"),
    )
    changed = ~F.col("old_tip").eqNullSafe(F.col("new_tip")) | ~F.col("old_total").eqNullSafe(F.col("new_total"))
    return paired.where((F.col("run_index") > 1) & changed).select(
        *DEDUP_KEY, "first_extracted_at", "second_extracted_at", "old_tip", "new_tip", "old_total", "new_total",
    )


def lag_bucket(lag_days: Column) -> Column:
    """Label of the extraction-lag bucket; negative lags fall in the first."""
    out = None
    for label, upper in LAG_BUCKETS:
        out = F.when(lag_days <= upper, F.lit(label)) if out is None else out.when(lag_days <= upper, F.lit(label))
    return out.otherwise(F.lit(LAST_LAG_BUCKET))


def late_arrival_report(raw: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Rows per pickup day and extraction-lag bucket, with the largest lag."""
    lag = F.datediff(F.to_date("extracted_at"), F.to_date("pickup_datetime"))
    return (
        raw.where(in_time_window("pickup_datetime", start, end))
        .select(F.to_date("pickup_datetime").alias("trip_date"), lag.alias("lag_days"))
        .groupBy("trip_date", lag_bucket(F.col("lag_days")).alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("lag_days").cast("int").alias("max_lag_days"))
    )


def extraction_run_summary(raw: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Per extraction run: rows received, distinct trip keys, keys seen for
    the first time, keys seen in an earlier run, keys whose tip or total
    changed since the previous run, and rows staging would reject.

    Rows are first collapsed per key and run (partial aggregation), so the
    per-key window that finds each key's first run sees one row per run.
    """
    per_key_run = raw.groupBy(*DEDUP_KEY, "extracted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rejection_reason(start, end).isNotNull()).alias("rejected"),
    )
    first_run = F.min("extracted_at").over(Window.partitionBy(*DEDUP_KEY))
    flagged = per_key_run.withColumn("is_new", F.col("extracted_at") == first_run)
    runs = flagged.groupBy("extracted_at").agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if("is_new").alias("new_keys"),
        F.count_if(~F.col("is_new")).alias("repeat_keys"),
        F.sum("rejected").cast("long").alias("rejected_rows"),
    )
    corrected = correction_audit(raw).groupBy(F.col("second_extracted_at").alias("extracted_at")).agg(
        F.count(F.lit(1)).alias("corrected_keys")
    )
    return runs.join(corrected, "extracted_at", "left").select(
        "extracted_at", "raw_rows", "distinct_keys", "new_keys", "repeat_keys",
        F.coalesce("corrected_keys", F.lit(0)).cast("long").alias("corrected_keys"), "rejected_rows",
    )


def month_closes(raw: DataFrame, months: list[dt.date], steps: int) -> DataFrame:
    """Each pickup month's trips and revenue as known at its close and at later month ends.

    Step 0 is the first day of the following month; rows extracted before a step's day count
    there.  A trip keeps its latest row of each step, which holds until a later step has
    another one, so all steps come from one deduplication.
    """
    month = F.trunc("pickup_datetime", "month").alias("pickup_month")
    age = (F.year("extracted_at") - F.year("pickup_datetime")) * 12 + F.month("extracted_at") - F.month("pickup_datetime")
    known = valid_trips(raw).withColumn("step", F.greatest(age, F.lit(0))).where(F.col("step") < steps)
    known = known.where(F.trunc("pickup_datetime", "month").isin(months))
    latest = keep_latest(known, [*DEDUP_KEY, "step"])
    next_step = F.lead("step", 1, steps).over(Window.partitionBy(*DEDUP_KEY).orderBy("step"))
    held = (
        latest.select(month, "total_amount", "step", next_step.alias("next_step"))
        .select("pickup_month", "total_amount", F.explode(F.sequence("step", F.col("next_step") - 1)).alias("months_after"))
        .groupBy("pickup_month", "months_after")
        .agg(F.count("*").alias("trip_count"), exact_sum("total_amount").alias("total_revenue"))
    )
    every = raw.sparkSession.createDataFrame([(m, k) for m in months for k in range(steps)], "pickup_month date, months_after int")
    return every.join(held, ["pickup_month", "months_after"], "left").select(
        "pickup_month", "months_after",
        F.add_months("pickup_month", F.col("months_after") + 1).alias("close_date"),
        F.coalesce("trip_count", F.lit(0)).alias("trip_count"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
    )


#: Charges that make up a trip's total, as far as its source has them.
CHARGES = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "ehail_fee",
)


def charge_breakdown(landed: DataFrame) -> DataFrame:
    """Per source file, trips whose total differs from the sum of their charges.

    Amounts are compared as the decimals they were written as, so a difference of half a
    cent is one whatever the doubles' last bits say.  NULL and NaN charges count as 0; trips without a
    total are counted apart.  Amounts from 1e14 on fail the run.
    """
    def amount(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value), value).cast("decimal(29,15)")

    charges = [F.coalesce(amount(c), F.lit(0).cast("decimal(29,15)")) for c in CHARGES if c in landed.columns]
    difference = F.col("total") - F.col("charges")
    over, under = difference >= F.lit("0.005").cast("decimal(3,3)"), difference <= F.lit("-0.005").cast("decimal(3,3)")
    rows = landed.select("source_file", amount("total_amount").alias("total"), reduce(Column.__add__, charges).alias("charges"))
    return rows.groupBy("source_file").agg(
        F.count("*").alias("trip_count"),
        F.count_if(F.col("total").isNull()).alias("no_total"),
        F.count_if(~over & ~under).alias("matching"),
        F.count_if(over).alias("overcharged"),
        F.count_if(under).alias("undercharged"),
        F.coalesce(F.sum(F.when(over | under, difference)).cast("double"), F.lit(0.0)).alias("net_difference"),
    )
