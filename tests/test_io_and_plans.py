"""Writers read back exactly; plans stay in the JVM and aggregate before shuffling."""

from riskloom.plans import company_jobs, io_jobs, scoring_jobs
from riskloom.sources.headers import check_collisions, normalize_header
from tests.oracle import data_dir


def test_csv_round_trip_is_exact(spark):
    sf = data_dir("sf0.001")
    back = io_jobs.export_model_ready_csv(spark, sf)
    orig = company_jobs.model_ready_table(spark, sf)
    assert sorted(back.collect()) == sorted(orig.collect())


def test_json_round_trip_is_exact(spark):
    sf = data_dir("sf0.001")
    back = scoring_jobs.write_predictions_json(spark, sf)
    orig = scoring_jobs.company_risk_report(spark, sf)
    assert sorted(back.collect()) == sorted(orig.collect())


def test_header_rules():
    assert normalize_header(" Funding-Total (USD) ") == "funding_total_usd"
    assert normalize_header(" FUNDING TOTAL USD ") == "funding_total_usd"
    check_collisions([("a b", "a_b"), ("a b", "a_b")])
    try:
        check_collisions([("A B", "a_b"), ("a-b", "a_b")])
        raise AssertionError("collision not detected")
    except ValueError as e:
        assert "A B" in str(e) and "a-b" in str(e)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_aggregates_on_the_map_side(spark):
    plan = _plan(company_jobs.model_ready_table(spark, data_dir("sf0.001")))
    assert "partial_min" in plan
    assert "Window" not in plan
