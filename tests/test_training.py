"""Fitting: a hand-solved five-row fit, brute-force order statistics, the split law, persistence."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.model import score
from riskloom.operators.quantiles import exact_medians, kth_smallest

FIVE = [(1, 1.0, "b", 0), (2, 2.0, "a", 0), (3, None, None, 1), (4, 4.0, "b", 0), (5, 10.0, "a", 1)]


@pytest.fixture()
def five(spark):
    return spark.createDataFrame(FIVE, "row_id bigint, x double, c string, label int")


def test_order_statistics_match_sorting(spark):
    rnd = random.Random(5)
    xs = [float(rnd.randint(0, 50)) for _ in range(2001)] + [None] * 30
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(6)
    vals = sorted(x for x in xs if x is not None)
    targets = {f"k{k}": (F.col("x"), k, None) for k in (1, 17, 1000, 2001, 2002)}
    got = kth_smallest(df, targets, band_limit=50, accuracy=100)
    assert got == {"k1": vals[0], "k17": vals[16], "k1000": vals[999], "k2001": vals[2000], "k2002": None}
    med = exact_medians(df.withColumn("y", F.lit(None).cast("double")), ["x", "y"], band_limit=50, accuracy=100)
    assert med == {"x": float(np.median(vals)), "y": None}


def test_median_of_values_that_many_rows_share(spark):
    flags = spark.range(400_000).select((F.col("id") % 5 > 2).cast("double").alias("flag"),
                                        F.when(F.col("id") % 2 == 0, 3.0).otherwise(4.0).alias("even"))
    assert exact_medians(flags, ["flag", "even"]) == {"flag": 0.0, "even": 3.5}


def _newton(X, y):
    n, n1 = len(y), y.sum()
    s = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    Xb = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(Xb.shape[1])
    P = np.eye(Xb.shape[1])
    P[-1, -1] = 0
    for _ in range(60):
        p = 1 / (1 + np.exp(-Xb @ w))
        step = np.linalg.solve(Xb.T @ (Xb * (s * p * (1 - p))[:, None]) + P, Xb.T @ (s * (p - y)) + P @ w)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_fit_job_matches_newton_on_tables(spark):
    from riskloom.plans import training_jobs as tj
    from tests.oracle import data_dir

    sf = data_dir("sf0.001")
    got = {r["feature"]: r["weight"] for r in tj.fit_baseline_coefficients(spark, sf).collect()}
    data = tj.assemble_features(spark, sf).collect()
    w = _newton(np.array([r["features"] for r in data]), np.array([r["label"] for r in data], float))
    names = list(got)
    assert len(names) == len(w)
    assert [got[k] for k in names] == pytest.approx(list(w), rel=1e-3, abs=1e-4)
