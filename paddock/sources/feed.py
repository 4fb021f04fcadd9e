"""Readers for the raw feed in each of its delivery layouts.

The feed arrives in one of two layouts:

* ``delivery`` -- the files a timing provider ships: CSV with a header,
  header-less CSV split over many files, JSON Lines (flat or with a nested
  object), one multi-line JSON array per file, and multi-line JSON split
  over many files.
* ``parquet`` -- one Parquet snapshot per dataset, ``<root>/<name>.parquet``,
  with the feed's own field names.

All readers apply the dataset's fixed schema (nothing is inferred) and keep
Spark's PERMISSIVE mode, so bad values become NULL and rows are never lost.
Reading is lazy: filters and column selections applied later are pushed into
the scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.sources.schemas import DATASETS, RAW_SCHEMAS


def scan_csv_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV whose first line names the fields; fields bind by position.

    In every CSV here a quote inside a quoted field is written twice.
    """
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def scan_csv_split(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Many header-less CSV files, matched by a glob, read as one table."""
    return spark.read.schema(schema).option("header", False).option("escape", '"').csv(pattern)


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV as text columns ``_c0``, ``_c1``, ...; a header line stays a row."""
    return spark.read.option("inferSchema", False).option("escape", '"').csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One JSON object per line; the schema may be a StructType or DDL text.

    A nested object is read as a struct when the schema says so.
    """
    return spark.read.schema(schema).json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Each file is one JSON document; a top-level array gives a row per element.

    A multi-line file cannot be split between tasks, so such feeds scale by
    the number of files; a glob reads many of them as one table.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_json_multiline_split(spark: SparkSession, pattern: str,
                              schema: T.StructType) -> DataFrame:
    """Many multi-line JSON files matched by a glob, read as one table."""
    return scan_json_multiline(spark, pattern, schema)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table; with a schema, partition columns get the stated type."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class Delivery:
    """Where a dataset's raw files sit below the feed root and how to read them."""

    pattern: str
    reader: str  # one of: csv_header, csv_split, json_lines, json_multiline


# The shipped layout of each dataset: file names and formats of the feed.
DELIVERY_LAYOUT: dict[str, Delivery] = {
    "circuits": Delivery("circuits.csv", "csv_header"),
    "races": Delivery("races.csv", "csv_header"),
    "constructors": Delivery("constructors.json", "json_lines"),
    "drivers": Delivery("drivers.json", "json_lines"),
    "results": Delivery("results.json", "json_lines"),
    "pit_stops": Delivery("pit_stops.json", "json_multiline"),
    "lap_times": Delivery("lap_times/lap_times_*.csv", "csv_split"),
    "qualifying": Delivery("qualifying/qualifying_split_*.json", "json_multiline"),
}

LAYOUTS = ("delivery", "parquet")


def read_raw(spark: SparkSession, root: str, name: str, layout: str = "parquet") -> DataFrame:
    """Read one raw dataset from a feed root in the given layout."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown dataset {name!r}; expected one of {DATASETS}")
    schema = RAW_SCHEMAS[name]
    root = root.rstrip("/")
    if layout == "parquet":
        return scan_parquet(spark, f"{root}/{name}.parquet", schema)
    if layout != "delivery":
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    spec = DELIVERY_LAYOUT[name]
    path = f"{root}/{spec.pattern}"
    if spec.reader == "csv_header":
        return scan_csv_header(spark, path, schema)
    if spec.reader == "csv_split":
        return scan_csv_split(spark, path, schema)
    if spec.reader == "json_lines":
        return scan_json_lines(spark, path, schema)
    return scan_json_multiline_split(spark, path, schema)


@dataclass(frozen=True)
class Feed:
    """A raw feed root in one layout; ``feed.table(name)`` reads a dataset."""

    spark: SparkSession
    root: str
    layout: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.layout)
