"""Data-profiling operators that work on any table.

Each profile is one aggregation pass over the table (every column's count
in the same ``agg``), whose single result row is then turned into long form
with ``explode`` — nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from insight_engine.functions.expressions import finite_number, safe_ratio


def _long_form(agg_row: DataFrame, entries: list) -> DataFrame:
    return agg_row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: declared type, non-NULL count, and the table's row and column counts.

    NaN counts as a present value here.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_c{i}").cast("bigint").alias("non_null_count"),
                        F.col("_rows").cast("bigint").alias("row_count"),
                        F.lit(len(fields)).cast("bigint").alias("column_count"))
               for i, f in enumerate(fields)]
    return _long_form(counts, entries)


def _missing(field) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating-point columns) per column that has any."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("null_count"))
               for i, f in enumerate(fields)]
    return _long_form(counts, entries).where(F.col("null_count") > 0) \
        .orderBy(F.col("null_count").desc(), F.col("column_name").asc_nulls_last())


def profile_sentinel_share(df: DataFrame, column: str, sentinel=0) -> DataFrame:
    """Rows whose ``column`` equals the "no value" ``sentinel``, and their share of all rows."""
    counted = df.agg(F.count_if(F.col(column) == F.lit(sentinel)).alias("sentinel_count"),
                     F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.col("sentinel_count").cast("bigint"), F.col("row_count").cast("bigint"),
                          safe_ratio("sentinel_count", "row_count").alias("share"))


def profile_numeric_share(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text in ``column`` is a finite decimal number, and their share of all rows."""
    counted = df.agg(F.count(finite_number(column)).alias("numeric_count"),
                     F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.col("numeric_count").cast("bigint"), F.col("row_count").cast("bigint"),
                          safe_ratio("numeric_count", "row_count").alias("share"))


def profile_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value of ``column``, most frequent first."""
    return df.where(F.col(column).isNotNull()) \
        .groupBy(F.col(column).cast("string").alias("value")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("count")) \
        .orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
