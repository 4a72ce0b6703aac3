"""Reading named Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read table ``name`` below ``root``: Parquet stages or headed CSV files."""
    if fmt == "parquet":
        return spark.read.parquet(table_path(root, name))
    if fmt == "csv":
        reader = spark.read.option("header", options.pop("header", True))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.csv(f"{root.rstrip('/')}/{name}")
    raise ValueError(f"unsupported format {fmt!r}")
