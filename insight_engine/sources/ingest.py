"""CSV ingestion and the persisted Parquet warehouse.

Loaders read headered CSV with a *declared* schema (no inference pass over
the data), map each column by its header name, and write Parquet.  Files
are read in parallel; only ``multiline`` files (quoted line breaks) are read
one task per file, because such a file cannot be split safely.

The warehouse keeps each full refresh as its own snapshot folder and records
the snapshot in an append-only load log; readers open the latest logged
snapshot, so a refresh becomes visible all at once and earlier loads drop
out of the warehouse.  Old snapshot folders are left for the operator's
retention policy to expire.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from insight_engine.sources.schemas import SHIPMENTS_DROPPED, TABLE_SCHEMAS, schema_of

# Field texts that mean "no value" in exported files.
NULL_TOKENS = ("NA", "N/A", "NaN", "NULL", "null", "None", "")

# Text layout of zone-less timestamps in CSV files, to the microsecond.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

LATIN_1 = "ISO-8859-1"

# Tables with texts that people wrote, which may hold line breaks.
FREE_TEXT_TABLES = ("order_reviews", "listings")


class MissingColumnsError(ValueError):
    """Raised before anything is written when a required column is absent from the input."""


class MissingSourceError(FileNotFoundError):
    """Raised before anything is written when a source file of a load does not exist."""


class WarehouseNotLoadedError(FileNotFoundError):
    """Raised when the warehouse is opened before any refresh has completed."""


def _csv_reader(spark: SparkSession, encoding: str, multiline: bool):
    return (spark.read.option("header", True).option("escape", '"').option("quote", '"')
            .option("encoding", encoding).option("multiLine", multiline).option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_TEXT).option("mode", "FAILFAST"))


def csv_header(spark: SparkSession, path: str, encoding: str = "UTF-8", multiline: bool = False) -> list[str]:
    """Column names in the header of the CSV input at ``path`` (reads only the first line)."""
    try:
        return _csv_reader(spark, encoding, multiline).csv(path).columns
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingSourceError(f"CSV source not found: {path}") from err


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
             multiline: bool = False, null_tokens: Sequence[str] | None = None,
             required: Sequence[str] = ()) -> DataFrame:
    """Read headered CSV, typing each header column from ``schema``.

    Columns are matched by header name, so the files' column order does not
    matter; a header column missing from ``schema`` stays text.  Names in
    ``required`` must all be in the header, else ``MissingColumnsError``.
    With ``null_tokens``, a field equal to one of them becomes NULL before it
    is typed; without, only an empty field is NULL, and a quoted empty one is
    an empty text.  Text is never trimmed.  A ``multiline`` file is read by one
    task, so a large export should come as many files.
    """
    header = csv_header(spark, path, encoding, multiline)
    missing = [c for c in required if c not in header]
    if missing:
        raise MissingColumnsError(f"columns missing from {path}: {', '.join(missing)}")
    declared = {f.name: f.dataType for f in schema.fields}
    reader = _csv_reader(spark, encoding, multiline).option("enforceSchema", False)
    if null_tokens is None:
        typed = StructType([StructField(c, declared.get(c, StringType())) for c in header])
        return reader.schema(typed).csv(path)
    as_text = StructType([StructField(c, StringType()) for c in header])
    raw = reader.schema(as_text).csv(path)
    tokens = [F.lit(t) for t in null_tokens]
    return raw.select(*[
        F.when(F.col(f"`{c}`").isin(*tokens), F.lit(None)).otherwise(F.col(f"`{c}`"))
        .cast(declared.get(c, StringType())).alias(c)
        for c in header])


def read_csv_latin1(spark: SparkSession, path: str, schema: StructType,
                    required: Sequence[str] = ()) -> DataFrame:
    """Read a Latin-1 encoded export; each byte is one character and missing-value tokens become NULL."""
    return read_csv(spark, path, schema, encoding=LATIN_1, null_tokens=NULL_TOKENS, required=required)


def drop_columns_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``, failing if any of them is absent (Spark's ``drop`` would ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"columns to drop are missing: {', '.join(missing)}")
    return df.drop(*columns)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet to a new folder ``path`` (it must not exist yet)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# ---------------------------------------------------------------- domain loaders

def load_shipments(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load the Latin-1 order-line export, drop its nine personal and bulky columns, write Parquet.

    The column check happens on the header, before anything is written.
    Dates stay text.  Returns the persisted table.
    """
    lines = read_csv_latin1(spark, csv_path, schema_of("shipments"), required=SHIPMENTS_DROPPED)
    write_table(drop_columns_strict(lines, SHIPMENTS_DROPPED), out_path)
    return spark.read.parquet(out_path)


def load_restaurants(spark: SparkSession, restaurants_csv: str, country_codes_csv: str,
                     out_dir: str) -> DataFrame:
    """Load the Latin-1 restaurant export and its country lookup into ``out_dir``.

    Writes ``restaurants`` and ``country_codes`` beside each other and returns
    the restaurant table.
    """
    restaurants = read_csv_latin1(spark, restaurants_csv, schema_of("restaurants"))
    codes = read_csv(spark, country_codes_csv, schema_of("country_codes"))
    base = out_dir.rstrip("/")
    write_table(restaurants, f"{base}/restaurants")
    write_table(codes, f"{base}/country_codes")
    return spark.read.parquet(f"{base}/restaurants")


def load_listings(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load the crawled listing CSV, whose quoted text fields hold commas, quotes and line breaks."""
    listings = read_csv(spark, csv_path, schema_of("listings"), multiline=True)
    write_table(listings, out_path)
    return spark.read.parquet(out_path)


def load_players(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load the player-attribute CSV (dates as yyyy-MM-dd, empty field = missing)."""
    write_table(read_csv(spark, csv_path, schema_of("players")), out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- warehouse

def _load_log(warehouse_dir: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/_loads"


def write_snapshot(spark: SparkSession, frames: Mapping[str, DataFrame], warehouse_dir: str,
                   partition_by: Mapping[str, Sequence[str]] = {}) -> str:
    """Write the tables as the warehouse's new content, in place of its earlier one, and return their folder.

    Readers see the earlier tables until the last new one is complete.
    """
    snapshot_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    snapshot = f"{warehouse_dir.rstrip('/')}/snapshots/{snapshot_id}"
    for name, df in frames.items():
        write_table(df, f"{snapshot}/{name}", partition_by.get(name, ()))
    spark.createDataFrame([(snapshot_id, snapshot, list(frames))],
                          "snapshot_id string, path string, tables array<string>") \
        .coalesce(1).write.mode("append").json(_load_log(warehouse_dir))
    return snapshot


def refresh_warehouse(spark: SparkSession, manifest: Mapping[str, str], warehouse_dir: str,
                      schemas: Mapping[str, str] = TABLE_SCHEMAS, partition_by: Mapping[str, Sequence[str]] = {},
                      multiline: Sequence[str] = FREE_TEXT_TABLES) -> DataFrame:
    """Full refresh: load every ``table → CSV path`` of ``manifest`` into a new snapshot.

    Every source is checked first; a missing one fails the refresh, naming
    it, before anything is written.  Each table goes to its own folder of the
    snapshot (optionally partitioned), then the snapshot is appended to the
    load log, which makes it the warehouse's current content: tables of
    earlier loads, including ones no longer in the manifest, are no longer
    part of it.  Returns the row-count audit (table_name, row_count).
    """
    missing = []
    frames = {}
    for name, path in manifest.items():
        try:
            schema = StructType.fromDDL(schemas[name]) if name in schemas else StructType([])
            frames[name] = read_csv(spark, path, schema, multiline=name in multiline)
        except MissingSourceError:
            missing.append(f"{name} ({path})")
    if missing:
        raise MissingSourceError(f"warehouse sources missing: {', '.join(missing)}")
    snapshot = write_snapshot(spark, frames, warehouse_dir, partition_by)
    return row_counts(spark, {name: f"{snapshot}/{name}" for name in manifest})


def row_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Load audit: one row per persisted table with its number of rows."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
             for name, path in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The tables of the latest completed refresh, by name.

    Raises ``WarehouseNotLoadedError`` with a clear message if no refresh has
    completed in ``warehouse_dir``.
    """
    try:
        log = spark.read.schema("snapshot_id string, path string, tables array<string>") \
            .json(_load_log(warehouse_dir))
        latest = log.orderBy(F.col("snapshot_id").desc()).limit(1).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = []
    if not latest:
        raise WarehouseNotLoadedError(
            f"no warehouse load found in {warehouse_dir}; run the warehouse refresh first")
    snap = latest[0]
    return {name: spark.read.parquet(f"{snap['path']}/{name}") for name in snap["tables"]}
