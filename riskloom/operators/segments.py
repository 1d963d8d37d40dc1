"""Segments of companies where a model is wrong more than chance explains."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.stats import two_sided_chance
from riskloom.session import staged

DOUBT = 0.05


def blind_spots(scored: DataFrame, columns: list[str], doubt: float = DOUBT) -> DataFrame:
    """One row per value of a column and per pair of values of two columns, for rows (columns, probability, label).

    ``z_score`` sets the failures against those that the probabilities promise; null when these leave no room for
    chance. A segment is a ``blind_spot`` when the chance of such a score, times the number of segments,
    is below ``doubt``. Null is a value like any other, so each column's segments add up to all rows.
    """
    nothing = F.lit(None).cast("string")

    def segment(one: str, two: str | None = None):
        return F.struct(F.lit(one).alias("column_1"), F.col(one).alias("value_1"),
                        (F.lit(two) if two else nothing).alias("column_2"), (F.col(two) if two else nothing).alias("value_2"))

    segments = [segment(c) for c in columns] + [segment(a, b) for a, b in combinations(columns, 2)]
    p = F.col("probability")
    counted = scored.select("probability", "label", F.inline(F.array(*segments))).groupBy(
        "column_1", "value_1", "column_2", "value_2").agg(
        F.count("*").alias("companies"), F.count_if(F.col("label") == 1).alias("failures"),
        F.avg(p).alias("mean_probability"), F.sum(p).alias("_expected"), F.sum(p * (1 - p)).alias("_spread"))
    counted = staged(counted, "segments")
    z = F.try_divide(F.col("failures") - F.col("_expected"), F.sqrt("_spread"))
    tests = counted.agg(F.count("*").alias("_tests"))
    return counted.crossJoin(F.broadcast(tests)).select(
        "column_1", "value_1", "column_2", "value_2", "companies", "failures", "mean_probability",
        (F.col("failures") / F.col("companies")).alias("failure_rate"), z.alias("z_score"),
        F.coalesce(two_sided_chance(z) * F.col("_tests") < doubt, F.lit(False)).alias("blind_spot"))
