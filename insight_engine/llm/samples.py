"""Samples of labelled rows that give every label an equal share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def even_sample(rows: DataFrame, label: Column, key: str, each: int, counted: DataFrame | None = None) -> DataFrame:
    """About ``each`` rows of every label, or all where there are fewer, chosen by a hash of ``key``.

    Only the counts per label are gathered.  Every row is then judged by itself, so a label that most rows share
    is no more work than others.  Rows with a null label are left out.  ``counted`` holds the rows to count by label where
    they are not ``rows`` themselves.
    """
    labelled = rows.withColumn("_label", label)
    sizes = (labelled if counted is None else counted.withColumn("_label", label)).groupBy("_label").agg(F.count(F.lit(1)).alias("_size"))
    place = F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)
    return labelled.join(sizes, "_label").where(place * F.col("_size") < each).drop("_label", "_size")
