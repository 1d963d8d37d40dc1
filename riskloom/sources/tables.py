"""Read the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` under folder ``base``.

    Parquet is the default; Catalyst prunes the columns a query uses and
    pushes its filters into the scan.
    """
    if fmt == "parquet":
        return spark.read.parquet(table_path(base, name))
    return spark.read.format(fmt).load(f"{base.rstrip('/')}/{name}")
