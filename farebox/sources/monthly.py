"""Monthly trip files: list the run's files, then scan them.

Two landing layouts are supported:

* a folder of files named ``{type}_tripdata_{YYYY}-{MM}.parquet`` under any
  URI Spark can read (``scan_monthly_files``), and
* a landed table per taxi type whose ``source_file`` column names the file each
  row came from (``landed_months``).

Either way the run reads exactly the manifest's months for each type, both end
months included.  Missing months are skipped.  Files are grouped by physical
schema so that a long backfill becomes one scan per distinct schema rather
than one per file.
"""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.datetimes import Moment, month_manifest
from farebox.storage import exists

log = logging.getLogger(__name__)


#: What can be wrong with an expected file.
MISSING, EMPTY, UNREADABLE = "missing", "empty", "unreadable"


@dataclass
class MonthlyScan:
    """Scans found for a run: one DataFrame per (taxi type, physical schema).

    ``rows`` holds the row count of each verified file.
    """

    parts: list[tuple[str, DataFrame]] = field(default_factory=list)
    read_files: list[str] = field(default_factory=list)
    skipped_files: list[tuple[str, str]] = field(default_factory=list)
    rows: dict[str, int] = field(default_factory=dict)

    @property
    def empty(self) -> bool:
        return not self.parts

    def skip(self, path: str, status: str) -> None:
        self.skipped_files.append((path, status))
        log.log(logging.INFO if status == MISSING else logging.WARNING, "skipping %s: %s", path, status)

    @property
    def harmed_months(self) -> set[tuple[int, int]]:
        """Year and month of files that exist but gave no rows.

        What is stored of such a month must not be replaced by the rest of its files.
        """
        names = (path for path, status in self.skipped_files if status in (EMPTY, UNREADABLE))
        found = (re.search(r"_(\d{4})-(\d\d)\.parquet$", name) for name in names)
        return {(int(m[1]), int(m[2])) for m in found if m}


def rows_by_file(files: DataFrame, *measures: Column) -> dict[str, int]:
    """Rows that a scan yields from each of its files; it reads the columns that ``measures`` need."""
    counted = files.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("rows"), *measures)
    return {r["file"]: r["rows"] for r in counted.collect()}


def verified_files(spark: SparkSession, schema: T.StructType, paths: list[str]) -> dict[str, int | None]:
    """Row count of each file, or None if it can't be decoded to its end.

    A footer tells how many rows a file should have.  All pages are then decoded, with
    their checksums, by a scan that leaves a file at its first damage: a damaged file yields
    fewer rows.  Two distributed passes cover all files; one row a file comes back.
    """
    expected = rows_by_file(spark.read.schema(schema).parquet(*paths))
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", True).option("parquet.page.verify-checksum.enabled", True)
    content = F.xxhash64(*(F.col(f"`{name}`") for name in schema.names))
    decoded = rows_by_file(reader.parquet(*paths), F.bit_xor(content).alias("content"))
    names = {path: path.rsplit("/", 1)[1] for path in paths}
    return {
        path: expected.get(name, 0) if expected.get(name, 0) == decoded.get(name, 0) else None
        for path, name in names.items()
    }


def scan_monthly_files(
    spark: SparkSession,
    base_uri: str,
    taxi_types,
    start: Moment,
    end: Moment,
) -> MonthlyScan:
    """Scan the run's monthly files under ``base_uri``.

    Absent, empty, cut-off and damaged files are named and left out as a whole.  Files
    whose footers agree on a schema are read together in one scan.
    """
    scan = MonthlyScan()
    groups: dict[tuple[str, str], list[str]] = {}
    for taxi_type, name in month_manifest(taxi_types, start, end):
        path = f"{base_uri.rstrip('/')}/{name}"
        if not exists(spark, path):
            scan.skip(path, MISSING)
            continue
        try:
            schema = spark.read.parquet(path).schema
        except (PySparkException, Py4JJavaError):  # unreadable footer or not Parquet at all
            scan.skip(path, UNREADABLE)
            continue
        if not schema.fields:
            scan.skip(path, EMPTY)
            continue
        groups.setdefault((taxi_type, schema.json()), []).append(path)
    for (taxi_type, schema_json), paths in groups.items():
        schema = T.StructType.fromJson(json.loads(schema_json))
        whole = []
        for path, rows in verified_files(spark, schema, paths).items():
            if rows:
                whole.append(path)
                scan.rows[path] = rows
            else:
                scan.skip(path, UNREADABLE if rows is None else EMPTY)
        if whole:
            scan.read_files += whole
            scan.parts.append((taxi_type, spark.read.schema(schema).parquet(*whole)))
    return scan


def landed_months(
    landed: DataFrame,
    taxi_type: str,
    start: Moment,
    end: Moment,
    file_column: str = "source_file",
) -> DataFrame:
    """Rows of a landed table that came from the run's files for one type.

    The file list is a literal ``IN`` filter, so Parquet row groups of other
    months are skipped by the scan.
    """
    names = [name for t, name in month_manifest([taxi_type], start, end) if t == taxi_type]
    if not names:
        return landed.where(F.lit(False))
    return landed.where(F.col(file_column).isin(names))


def scan_landed_tables(
    tables: dict[str, DataFrame],
    taxi_types,
    start: Moment,
    end: Moment,
    file_column: str = "source_file",
) -> MonthlyScan:
    """``MonthlyScan`` over landed tables keyed by taxi type.

    The files present are listed first: one small aggregate over the file-name
    column (bounded by the number of months in the run) tells which expected
    files hold rows; absent or empty ones are skipped.
    """
    scan = MonthlyScan()
    wanted = month_manifest(list(taxi_types), start, end)
    listings = []
    for taxi_type in taxi_types:
        names = [n for t, n in wanted if t == taxi_type]
        if taxi_type not in tables or not names:
            continue
        listings.append(
            landed_months(tables[taxi_type], taxi_type, start, end, file_column)
            .select(F.lit(taxi_type).alias("taxi_type"), F.col(file_column).alias("file_name"))
            .distinct()
        )
    present: set[tuple[str, str]] = set()
    if listings:
        union = listings[0]
        for df in listings[1:]:
            union = union.unionByName(df)
        present = {(r["taxi_type"], r["file_name"]) for r in union.collect()}
    for taxi_type, name in wanted:
        if (taxi_type, name) in present:
            scan.read_files.append(name)
        else:
            scan.skipped_files.append((name, "missing or empty"))
    for taxi_type in taxi_types:
        names = [n for t, n in present if t == taxi_type]
        if names:
            rows = tables[taxi_type].where(F.col(file_column).isin(sorted(names)))
            scan.parts.append((taxi_type, rows.drop(file_column)))
    return scan
