"""Forecast tables handed from one job to the next.

Spark resolves column names without regard to case by default, so a forecast
column such as ``Plate_Appearances`` would collide with an observed
``plate_appearances``. Forecast tables are written with their exact names and
read back with the same schema; callers rename before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_forecast(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Persist a forecast table at a new ``path``, keeping column names and types exactly.

    An existing ``path`` is refused rather than replaced, so a forecast already
    handed to a later job is never overwritten.
    """
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")


def read_forecast(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Load a forecast written by ``write_forecast``; pass ``schema`` for CSV."""
    if fmt == "parquet":
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    raise ValueError(f"unsupported format: {fmt}")
