"""Matching names, word associations, load summaries and calibration against plain computations on made-up rows."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from riskloom.operators.association import word_associations
from riskloom.operators.calibration import calibrate, fit_curve
from riskloom.operators.summaries import load_history, store_summaries

rng = random.Random(5)


def groups_of(links):
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def shared(a, b):
    a, b = ({f" {x} "[i:i + 3] for i in range(len(x))} for x in (a, b))
    return len(a & b) / len(a | b)


def test_a_planted_word_leaks_and_shuffled_labels_do_not(spark):
    rows = [(" ".join(rng.choices([f"w{i}" for i in range(60)], k=8)), rng.randrange(2)) for _ in range(1500)]
    rows = [(text + (" Post-Mortem" if label and rng.random() < 0.1 else ""), label) for text, label in rows]
    rows += [(None, 1), ("", 0), ("ends ENDS", 0)]
    found = {r.word: r for r in word_associations(spark.createDataFrame(rows, "text string, label int")).collect()}
    assert {w for w, r in found.items() if r.leaks} == {"post", "mortem"}
    texts = [(set(t.lower().replace("-", " ").split()), y) for t, y in rows if t is not None]
    r = found["w7"]
    a, b = (sum("w7" in t and y == label for t, y in texts) for label in (1, 0))
    c, d = (sum("w7" not in t and y == label for t, y in texts) for label in (1, 0))
    chi = len(texts) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert (r.companies, r.failures) == (a + b, a) and found["ends"].companies == 1
    assert r.chi_square == pytest.approx(chi) and r.p_value == pytest.approx(math.erfc(math.sqrt(chi / 2)))
    labels = [y for _, y in rows]
    rng.shuffle(labels)
    shuffled = spark.createDataFrame([(t, y) for (t, _), y in zip(rows, labels)], "text string, label int")
    assert word_associations(shuffled).where("leaks").count() == 0


def test_summaries_merge_and_replace(spark, tmp_path):
    path = str(tmp_path / "summaries")
    loads = {f: [(f, dt.datetime(2025, 1, day), rng.choice([None, -0.0, 0.0, *map(float, range(500))]),
                  rng.choice(["unknown", "a", "A", "b"])) for _ in range(800)] for f, day in (("b", 1), ("a", 2), ("c", 3))}
    schema = "source_file string, loaded_at timestamp, x double, sector string"

    def store(rows):
        store_summaries(spark.createDataFrame(rows, schema).withColumn("empty", F.lit(None).cast("double")), path,
                        ["x", "empty"], ["sector"])

    store(loads["b"] + loads["a"][:10])
    store(loads["a"])  # again, whole this time
    store(loads["c"])
    got = {(r.source_file, r.column_name): r for r in load_history(spark.read.parquet(path)).collect()}
    assert len(got) == 9
    before = []
    for f in "bac":
        before += loads[f]
        for rows, end in ((loads[f], ""), (before, "_so_far")):
            x = [r[2] for r in rows if r[2] is not None]
            r = got[f, "x"]
            assert (r["row_count" + end], r["filled" + end]) == (len(rows), len(x))
            assert abs(r["distinct_values" + end] - len(set(x))) <= 0.05 * len(set(x))
            assert abs(sum(v < r["median_value" + end] for v in x) / len(x) - 0.5) < 0.01
            assert got[f, "sector"]["distinct_values" + end] == 3 and got[f, "sector"]["median_value" + end] is None
            assert got[f, "empty"]["filled" + end] == 0 and got[f, "empty"]["median_value" + end] is None


def test_curve_equals_the_minimax_solution(spark):
    rows = [(round(rng.random(), 2), 0) for _ in range(400)]
    rows = [(p, int(rng.random() < 0.2 + p / 2)) for p, _ in rows]
    curve = fit_curve(spark.createDataFrame(rows + [(None, 1), (0.5, None)], "probability double, label int"))
    points = sorted({p for p, _ in rows})
    mean = {(a, b): statistics.fmean(y for p, y in rows if a <= p <= b) for a in points for b in points if a <= b}
    # the value at p is the largest, over starts up to p, of the smallest mean over ends from p on
    best = {p: max(min(mean[a, b] for b in points if b >= p) for a in points if a <= p) for p in points}
    asked = points + [points[0] / 2, 0.0, 1.0, (points[3] + points[4]) / 2]
    got = calibrate(spark.createDataFrame([(p,) for p in asked] + [(None,)], "failure_probability double"), curve).collect()
    assert len(got) == len(asked) + 1
    for p, calibrated in got:
        want = None if p is None else best[max([x for x in points if x <= p], default=points[0])]
        assert calibrated == (want if want is None else pytest.approx(want))
    assert fit_curve(spark.createDataFrame([], "probability double, label int")).count() == 0
