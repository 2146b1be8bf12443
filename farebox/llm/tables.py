"""Inputs shared by the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.storage import shared_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, through Spark's own reader.

    Also makes the session's shared folder known to ``checkpoint()``.
    """
    shared_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text: str | Column = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
