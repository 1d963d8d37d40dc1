"""Calibrated probabilities: a curve that never falls, fitted to what really happened."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import staged

PLACES = 12
CELLS = 1000
BLOCKS = "low double, total double, weight double"


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring blocks while a later one has no higher mean than the one before it."""
    lows, totals, weights = [], [], []
    for batch in batches:
        for low, total, weight in zip(*(column.to_pylist() for column in batch.columns)):
            while lows and totals[-1] * weight >= total * weights[-1]:
                low, total, weight = lows.pop(), total + totals.pop(), weight + weights.pop()
            lows.append(low)
            totals.append(total)
            weights.append(weight)
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()) for x in (lows, totals, weights)],
                                     ["low", "total", "weight"])


def fit_curve(scored: DataFrame) -> DataFrame:
    """Isotonic regression of label on probability: (low, high, calibrated), one row per step of the curve.

    A step holds from its ``low`` to below its ``high``; the first reaches down and the last up without end
    (null). Probabilities that agree to 12 places share a value. Rows without a probability or label
    are left out; without any row the curve is empty.

    Equal probabilities are added up first and neighbouring ones pooled in parallel, range by range. Pooling the
    remaining steps of all ranges once more gives the same curve as pooling all rows in one place. With
    labels of 0 and 1, n rows leave in the order of n^(2/3) steps at most for that last task.
    """
    known = scored.where("probability is not null and label is not null")
    points = known.groupBy(F.round("probability", PLACES).alias("low")).agg(
        F.sum("label").cast("double").alias("total"), F.count("*").cast("double").alias("weight"))
    ranges = staged(points.repartitionByRange("low").sortWithinPartitions("low").mapInArrow(_pool, BLOCKS), "curve-ranges")
    steps = staged(ranges.repartition(1).sortWithinPartitions("low").mapInArrow(_pool, BLOCKS), "curve-steps")
    place = Window.orderBy("low")
    return steps.select(F.when(F.lag("low").over(place).isNotNull(), F.col("low")).alias("low"),
                        F.lead("low").over(place).alias("high"), (F.col("total") / F.col("weight")).alias("calibrated"))


def _cell(p) -> Column:
    return F.least(F.greatest(F.floor(p * CELLS), F.lit(0)), F.lit(CELLS)).cast("int")


def calibrate(scored: DataFrame, curve: DataFrame) -> DataFrame:
    """Add calibrated_probability to rows with a failure_probability; null where that is null or the curve is empty.

    Steps are found by the thousandth they reach into, so no task compares a row with the whole curve.
    """
    p = F.round("failure_probability", PLACES)
    low, high = F.coalesce("low", F.lit(0.0)), F.coalesce("high", F.lit(1.0))
    steps = curve.withColumn("cell", F.explode(F.sequence(_cell(low), _cell(high))))
    rows = scored.withColumn("_p", p).withColumn("_cell", _cell(p))
    fits = (F.col("_cell") == F.col("cell")) & (F.col("low").isNull() | (F.col("_p") >= F.col("low"))) & (
        F.col("high").isNull() | (F.col("_p") < F.col("high")))
    return rows.join(steps, fits, "left").select(*scored.columns, F.col("calibrated").alias("calibrated_probability"))
