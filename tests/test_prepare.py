"""Preparation on a hand-traced set of raw records (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from riskloom.columns import MODEL_READY
from riskloom.operators.labels import audit_text_leakage, derive_labels
from riskloom.plans.prepare import drop_leaky_columns, model_ready, prepare_companies

RAW = [
    (1, " Acme ", "CA", "Austin, TX", "2016", "3000000", "2", "5", "2018-03-01", "Acquired"),
    (2, "Acme", "NY", None, "2010", "1", "1", "1", None, "closed"),
    (3, "Bolt", None, None, "2020", "1", "1", "1", None, "stealth"),
    (4, "Bolt", None, "Miami FL", "2026", "undisclosed", "0", "1", "bad", " Shut Down "),
    (5, None, None, "Berlin", None, "100", "0", None, None, "ipo"),
    (6, "", "TX", None, "2020", "1", "1", "1", None, "dead"),
    (7, "Tripod", None, None, "2020", "900.9", "1", "0", "2019-01-01", "live"),
]
SCHEMA = ("record_id bigint, name string, state_code string, location string, founded_year string, "
          "funding_total_usd string, funding_rounds string, milestones string, first_funding_at string, status string")


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(RAW, SCHEMA)


def test_model_ready_rows(raw):
    mr = model_ready(raw)
    assert mr.columns == ["row_id"] + MODEL_READY
    got = {r["row_id"]: r for r in mr.collect()}
    assert sorted(got) == [1, 4, 5, 7]
    expect = {
        1: ("Acme", "CA", 10.0, 1500000.0, 0.5, 2.0, 0),
        4: ("Bolt", "southeast", 0.0, None, None, None, 1),
        5: ("unknown", "berlin", None, None, None, None, 0),
        7: ("Tripod", "unknown", 6.0, 900.9, 0.0, -1.0, 0),
    }
    for rid, (name, region, age, fpr, mpy, yff, label) in expect.items():
        r = got[rid]
        assert (r["startup_name"], r["region"], r["company_age_years"], r["funding_per_round_usd"],
                r["milestones_per_year"], r["years_to_first_funding"], r["failed_within_24_months"]) == \
               (name, region, age, fpr, mpy, yff, label)
    assert got[1]["description"] == "Startup Acme operates in unknown and is based in Austin, TX."
    assert got[5]["recent_update"] == "Founded in unknown, with total funding of 100 USD and company age of unknown years."


def test_labels_and_audit(raw):
    labels = {r["row_id"]: r["label"] for r in derive_labels(raw).collect()}
    assert labels == {1: 0, 2: 1, 3: None, 4: 1, 5: 0, 6: 1, 7: 0}
    audit = {r["column_name"]: r["potential_leak"] for r in audit_text_leakage(model_ready(raw), ["description"]).collect()}
    assert audit == {"description": True}


def test_leaky_stage_masks_whole_table(spark, raw):
    leaky = raw.withColumn("funding_round_code", F.when(F.col("record_id") == 7, " IPO ").otherwise("seed"))
    assert {r["stage"] for r in model_ready(leaky).collect()} == {None}
    unlabelled_leak = raw.withColumn("funding_round_code", F.when(F.col("record_id") == 3, "ipo").otherwise("seed"))
    assert {r["stage"] for r in model_ready(unlabelled_leak).collect()} == {"seed"}


def test_no_labelled_row_is_an_error(spark, raw, tmp_path):
    with pytest.raises(ValueError):
        prepare_companies(raw.where("record_id = 3"), output_path=str(tmp_path / "mr"))


def test_missing_label_source_is_an_error(raw):
    with pytest.raises(ValueError):
        model_ready(raw.drop("status"))


def test_result_independent_of_partitioning(raw):
    a = sorted(model_ready(raw).collect())
    b = sorted(model_ready(raw.repartition(5)).collect())
    assert a == b


def test_drop_leaky_columns(raw):
    kept = drop_leaky_columns(raw.withColumn("is_closed", raw["status"]))
    assert "status" not in kept.columns and "is_closed" not in kept.columns and "location" not in kept.columns
    assert "name" in kept.columns
