"""CSV export of a frame: a folder of part files, each with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with a header and no index column.

    Dates are written as ``yyyy-MM-dd`` and doubles in their shortest
    round-trip form, so reading back with the same schema returns the same
    values.
    """
    df.write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv`` with an explicit schema."""
    return spark.read.option("header", True).option("dateFormat", "yyyy-MM-dd").schema(schema).csv(path)
