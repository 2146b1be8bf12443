"""Exact sums and means of money-like values held as doubles.

Floating-point sums depend on the order rows meet, which a shuffle does not
fix, so two runs of the same report could differ in the last bits and round
differently at half-cent ties.  Here a double counts as the shortest decimal that reads
back as it.  Most are whole hundredths and add up as integers; the few others add up as
decimals.  Both kinds of sum are the same under any partitioning, and only the result
is rounded: half away from zero, once.

Decimals are kept to 15 places.  Values from 1e20 on, whose neighbours lie thousands apart, are
added as doubles.  NULL, NaN and infinite values count as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Magnitude from which hundredths no longer fit the integers that doubles hold exactly.
INTEGER_LIMIT = 9e13
DECIMAL_LIMIT = 1e20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hundredths(c: Column | str) -> Column:
    """The value in integer hundredths (NULL for NULL, NaN or out-of-range)."""
    return F.round(_col(c) * 100).try_cast("long")


class _Sums:
    """The three partial sums of a column, as aggregates."""

    def __init__(self, c: Column | str):
        value = _col(c).cast("double")
        value = F.when(F.abs(value) < float("inf"), value)
        whole = hundredths(value)
        is_whole = (F.abs(value) < INTEGER_LIMIT) & (whole / F.lit(100.0) == value)
        fits = F.abs(value) < DECIMAL_LIMIT
        self.count = F.count(value)
        self.whole = F.sum(F.when(is_whole, whole))
        self.other = F.sum(F.when(~is_whole & fits, value).try_cast("decimal(35,15)"))
        self.huge = F.sum(F.when(~fits, value))

    @property
    def decimal(self) -> Column:
        """The exact sum without huge values, with 15 decimals."""
        cents = F.coalesce(self.whole, F.lit(0)).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")
        return cents + F.coalesce(self.other, F.lit(0)).cast("decimal(37,15)")

    @property
    def double(self) -> Column:
        return self.decimal.cast("double") + F.coalesce(self.huge, F.lit(0.0))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: sum of non-NULL values; NULL when the group has none."""
    sums = _Sums(c)
    return F.when(sums.count > 0, sums.double)


def exact_mean(c: Column | str) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from
    zero to 2 decimals; NULL when the group has no value."""
    sums = _Sums(c)
    # Whole half-cents of the sum decide how its mean rounds.
    small = sums.huge.isNull() & (F.abs(sums.decimal) < 10**16)
    half_cents = F.call_function("div", F.abs(sums.decimal), F.lit("0.005").cast("decimal(3,3)"))
    magnitude = F.call_function("div", half_cents + sums.count, sums.count * 2) / F.lit(100.0)
    mean = F.when(small, F.signum(sums.decimal) * magnitude).otherwise(F.round(sums.double / sums.count, 2))
    return F.when(sums.count > 0, mean)
