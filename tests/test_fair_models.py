"""Grouped splits, shared attributions and blind spots against plain computations on made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.segments import blind_spots
from riskloom.plans import scoring_jobs, training_jobs

rng = random.Random(3)


def test_blind_spots_find_the_planted_segment(spark):
    rows = []
    for i in range(4000):
        a, b, p = rng.choice(["x", "y", None]), rng.choice(["u", "v"]), rng.uniform(0.2, 0.8)
        rows.append((a, b, p, int(rng.random() < (0.95 if (a, b) == ("x", "u") else p))))
    found = {tuple(r)[:4]: r for r in blind_spots(
        spark.createDataFrame(rows, "a string, b string, probability double, label int"), ["a", "b"]).collect()}
    assert len(found) == 3 + 2 + 6
    assert sum(r.companies for k, r in found.items() if k[0] == "a" and k[2] is None) == len(rows)
    own = [(p, y) for a, b, p, y in rows if (a, b) == ("x", "u")]
    r = found["a", "x", "b", "u"]
    z = (sum(y for _, y in own) - sum(p for p, _ in own)) / math.sqrt(sum(p * (1 - p) for p, _ in own))
    assert r.blind_spot and r.z_score == pytest.approx(z) and r.companies == len(own)
    assert not any(r.blind_spot for k, r in found.items() if "x" not in k and "u" not in k)


def test_jobs_cover_every_company(spark, sf001):
    companies = training_jobs.split_related_companies(spark, sf001)
    assert companies.columns == ["row_id", "group_key", "label", "split"]
    singles = scoring_jobs.find_model_blind_spots(spark, sf001).where("column_1 = 'region' and column_2 is null")
    assert singles.agg(F.sum("companies")).first()[0] == companies.count()
