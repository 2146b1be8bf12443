"""Lookup seeds: small code tables loaded with a declared schema.

A seed is read strictly.  A CSV row that does not parse is an error
(``FAILFAST``), and a Parquet column whose values do not fit the declared type
fails the load instead of turning into NULL.  Seeds are small but their size is
still checked before any join broadcasts them (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schema import PAYMENT_SCHEMA, RATE_CODE_SCHEMA, ZONE_SCHEMA
from farebox.sources.tables import table_path


class SeedLoadError(ValueError):
    """A seed row does not fit the declared schema."""


def _strict_cast(df: DataFrame, schema: T.StructType) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SeedLoadError(f"seed is missing columns {missing}")
    cols = []
    for f in schema.fields:
        src = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(src.cast("string").alias(f.name))
            continue
        converted = src.try_cast(f.dataType)
        # A value that cannot be converted fails the load (checked lazily by the
        # first action), unlike a lenient cast that would hide it as NULL.
        cols.append(
            F.when(src.isNotNull() & converted.isNull(),
                   F.raise_error(F.concat(F.lit(f"seed value does not fit {f.name}: "),
                                          src.cast("string"))))
            .otherwise(converted)
            .cast(f.dataType)
            .alias(f.name)
        )
    return df.select(*cols)


def load_seed(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None
) -> DataFrame:
    """Load a seed from CSV (with header) or Parquet, typed by ``schema``."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    return _strict_cast(spark.read.parquet(path), schema)


def load_payment_types(spark: SparkSession, data_dir: str, name: str = "payment_types") -> DataFrame:
    """The payment code lookup of a data folder."""
    return load_seed(spark, table_path(data_dir, name), PAYMENT_SCHEMA, "parquet")


def load_rate_codes(spark: SparkSession, data_dir: str, name: str = "rate_codes") -> DataFrame:
    """The rate code lookup of a data folder."""
    return load_seed(spark, table_path(data_dir, name), RATE_CODE_SCHEMA, "parquet")


def load_taxi_zones(spark: SparkSession, data_dir: str, name: str = "taxi_zones") -> DataFrame:
    """The taxi zone lookup of a data folder."""
    return load_seed(spark, table_path(data_dir, name), ZONE_SCHEMA, "parquet")
