"""Reading the analysis tables from a folder of Parquet files.

A data folder holds one ``<table>.parquet`` file or directory per table.  Reads
are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, n) for n in names)
