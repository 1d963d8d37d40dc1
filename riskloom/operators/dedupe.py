"""Keep the first record per key without a skewed shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the smallest ``order`` value per ``key``; ``order`` must be unique and not null.

    The smallest values are found on these two columns alone, combined on the map side, so a key
    with a third of all rows sends one pair per map task. The rows are then picked by their
    ``order`` value, which spreads evenly, and columns that no later step reads are never read.
    """
    firsts = df.groupBy(key).agg(F.min(order).alias(order)).select(order)
    return df.join(firsts, order, "left_semi")


def duplicate_report(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per key: kept id (smallest ``order``), rows and removed = rows - 1."""
    return df.groupBy(key).agg(
        F.min(order).alias("kept_row_id"), F.count(F.lit(1)).alias("rows")
    ).withColumn("removed", F.col("rows") - 1)


def duplicate_count(df: DataFrame, key_exprs: dict) -> DataFrame:
    """Rows beyond the first per value of each key expression; null equals null."""
    total = F.count(F.lit(1))
    aggs = [(total - F.count_distinct(F.coalesce(e.cast("string"), F.lit("\u0000null")),
                                      F.isnull(e))).alias(n) for n, e in key_exprs.items()]
    return df.agg(*aggs)
