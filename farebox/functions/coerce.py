"""Lenient type coercion for landed source columns.

Source files disagree on types: codes arrive as doubles, integers or text,
amounts may hold NaN, and for-hire files carry times as text.  These column
expressions turn any of them into the canonical raw types without a Python
UDF, and never raise on junk, whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest double that still converts to a 64-bit integer exactly.
_LONG_LIMIT = 9.2e18

# Text accepted as a timestamp: a date, optionally a time with optional
# fraction, which a zone suffix may follow ('Z', '+hh', '+hhmm' or '+hh:mm').
_TIMESTAMP_TEXT = (
    r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
_ZONE_SUFFIX = r":[\d:.]+(Z|[+-]\d{2}(:?\d{2})?)$"


def _as_double(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.trim(c).try_cast("double")
    return c.cast("double")


def to_long(c: Column | str, data_type: T.DataType) -> Column:
    """Whole numbers become bigint; NaN, junk text and fractions become NULL.

    ``data_type`` is the source column's type, known from the file schema.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(data_type, T.BooleanType) or isinstance(data_type, T.NullType):
        return F.lit(None).cast("long")
    d = _as_double(c, data_type)
    whole = (~F.isnan(d)) & (F.abs(d) < F.lit(_LONG_LIMIT)) & (d == F.floor(d))
    return F.when(whole, d.cast("long")).otherwise(F.lit(None).cast("long"))


def to_double(c: Column | str, data_type: T.DataType) -> Column:
    """Numbers become double with NaN turned into NULL; junk text becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, T.BooleanType) or isinstance(data_type, T.NullType):
        return F.lit(None).cast("double")
    d = _as_double(c, data_type)
    return F.nanvl(d, F.lit(None).cast("double"))


def utc_wall_clock(c: Column) -> Column:
    """Turn an instant (TIMESTAMP) into its UTC wall-clock time (TIMESTAMP_NTZ).

    Microseconds since the epoch are added to the NTZ epoch, so the result
    does not depend on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)


def to_utc_timestamp_ntz(c: Column | str, data_type: T.DataType) -> Column:
    """Parse any source time into a UTC TIMESTAMP_NTZ.

    Naive text and TIMESTAMP_NTZ values are UTC as written.  Text carrying an
    offset is converted to UTC.  Empty, malformed or impossible values become
    NULL for that value only.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, T.TimestampNTZType):
        return c
    if isinstance(data_type, T.TimestampType):
        return utc_wall_clock(c)
    if isinstance(data_type, T.DateType):
        return c.cast("timestamp_ntz")
    if not isinstance(data_type, T.StringType):
        return F.lit(None).cast("timestamp_ntz")
    s = F.trim(c)
    well_formed = s.rlike(_TIMESTAMP_TEXT)
    zoned = s.rlike(_ZONE_SUFFIX)
    naive = s.try_cast("timestamp_ntz")
    instant = s.try_cast("timestamp")
    return (
        F.when(well_formed & zoned, utc_wall_clock(instant))
        .when(well_formed, naive)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
