"""Lookup joins against small dimensions, broadcast only behind a size check.

A lookup table is broadcast to every executor only after a bounded count
proves it has at most ``max_rows`` rows.  Beyond that bound the same left join
runs as an ordinary shuffle join (adaptive execution may still convert it), so
a dimension that grows with the data never exhausts executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox import storage

# Lookups this small are always safe to ship to every executor.
DEFAULT_BROADCAST_ROWS = 100_000


def rows_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


# Size decisions for file-backed frames, keyed by plan and file listing, so a
# lookup read by many jobs of one process is counted once.
_SMALL_CACHE: dict[tuple, bool] = {}


def _cache_key(df: DataFrame, max_rows: int) -> tuple | None:
    files = df.inputFiles()
    if not files:
        return None
    sizes = tuple(storage.file_size(df.sparkSession, f) for f in sorted(files))
    return (df.semanticHash(), tuple(sorted(files)), sizes, max_rows)


def bounded_row_counts(frames: dict[str, DataFrame], max_rows: int) -> dict[str, bool]:
    """For each named frame, whether it has at most ``max_rows`` rows, decided
    in one job that reads at most ``max_rows + 1`` rows of each.

    Frames read from unchanged files are decided once per process.
    """
    keys = {name: _cache_key(df, max_rows) for name, df in frames.items()}
    out = {name: _SMALL_CACHE[k] for name, k in keys.items() if k is not None and k in _SMALL_CACHE}
    todo = {name: df for name, df in frames.items() if name not in out}
    if todo:
        parts = [
            df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
            for name, df in todo.items()
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = {r["name"]: r["n"] for r in union.collect()}
        for name in todo:
            out[name] = counts.get(name, 0) <= max_rows
            if keys[name] is not None:
                _SMALL_CACHE[keys[name]] = out[name]
    return out


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small."""
    return F.broadcast(df) if rows_at_most(df, max_rows) else df


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict[str, str],
    *,
    broadcast: bool | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left outer equi-join that adds ``columns`` (dim name -> output name).

    Every fact row is kept exactly once provided the dimension key is unique;
    a NULL or unmatched key gives NULL attributes.  ``broadcast`` may be
    passed when the caller has already checked the dimension's size.
    """
    key_alias = f"__lookup_{dim_key}"
    small = dim.select(
        F.col(dim_key).alias(key_alias), *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    if broadcast is None:
        broadcast = rows_at_most(dim, max_rows)
    if broadcast:
        small = F.broadcast(small)
    joined = facts.join(small, facts[fact_key] == small[key_alias], "left")
    return joined.drop(key_alias)
