"""Raw readers and the text-combining stage, on files and rows made up for the test."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskloom.operators.labels import derive_labels, label_source
from riskloom.operators.stages import TextCombiner
from riskloom.plans.prepare import model_ready
from riskloom.columns import RAW_COLUMNS
from riskloom.sources.csv_ingest import read_ingested, start_ingest
from riskloom.sources.raw import read_raw_csv, with_row_order

CSV = """ Company Name ,Category-Code,STATE,Funding Total (USD),Funding Rounds,Status,Description
Acme,software,CA,"1,200,000",2,operating,"Big, ""quoted"" text"
Bolt,web,NY,N/A,1,closed,
Acme,web,TX,500,1,closed,dup
"""


def test_raw_csv_to_model_ready(spark, tmp_path):
    path = tmp_path / "companies.csv"
    path.write_text(CSV)
    raw = read_raw_csv(spark, str(path))
    assert raw.columns == ["company_name", "category_code", "state", "funding_total_usd", "funding_rounds",
                           "status", "description"]
    rows = {r["company_name"] + r["category_code"]: r for r in raw.collect()}
    assert rows["Boltweb"]["funding_total_usd"] is None and rows["Boltweb"]["description"] is None
    assert rows["Acmesoftware"]["description"] == 'Big, "quoted" text'
    mr = {r["startup_name"]: r for r in model_ready(with_row_order(raw)).collect()}
    assert set(mr) == {"Acme", "Bolt"}
    assert mr["Acme"]["sector"] == "software" and mr["Acme"]["funding_total_usd"] is None
    assert mr["Bolt"]["region"] == "NY" and mr["Bolt"]["failed_within_24_months"] == 1


def test_header_collision_is_an_error(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("Funding Total,funding-total\n1,2\n")
    with pytest.raises(ValueError):
        read_raw_csv(spark, str(path))


def test_existing_label_wins_when_it_has_values(spark):
    df = spark.createDataFrame([(1, 1.0, "operating"), (2, None, "closed")],
                               "record_id bigint, failed_within_24_months double, status string")
    assert label_source(df) == "failed_within_24_months"
    assert [r["label"] for r in derive_labels(df).orderBy("row_id").collect()] == [1, None]
    empty = df.selectExpr("record_id", "CAST(NULL AS DOUBLE) AS failed_within_24_months", "status")
    assert [r["label"] for r in derive_labels(empty).orderBy("row_id").collect()] == [0, 1]


def test_text_combiner_stage(spark, tmp_path):
    df = spark.createDataFrame([("a", None), ("", " b ")], "description string, founder_bios string")
    stage = TextCombiner()
    assert [r["combined_text"] for r in stage.transform(df).collect()] == ["a", "b"]
    model = Pipeline(stages=[stage]).fit(df)
    model.write().overwrite().save(str(tmp_path / "p"))
    again = PipelineModel.load(str(tmp_path / "p"))
    assert [r["combined_text"] for r in again.transform(df).collect()] == ["a", "b"]


def test_quarantine_names_the_physical_line(spark, tmp_path):
    """Line breaks inside quoted fields count; the rows and the malformed lines are made up for the test."""
    (tmp_path / "in").mkdir()
    row = [""] * len(RAW_COLUMNS)
    row[:3], row[-1] = ["1", "a.csv", "2025-01-01T00:00:00.000000Z"], '"two\nlines"'
    lines = [",".join(RAW_COLUMNS), ",".join(row), "too,short", ",".join(row).replace("1", "2", 1), "also,short"]
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines) + "\n")
    out = [str(tmp_path / n) for n in ("in", "raw", "bad", "files", "state")]
    start_ingest(spark, *out).awaitTermination()
    assert sorted(r["line"] for r in spark.read.parquet(out[2]).collect()) == [4, 7]
    assert sorted(r["record_id"] for r in read_ingested(spark, out[1]).collect()) == [1, 2]


def test_row_order_follows_file_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name\nfirst\nsecond\n")
    (tmp_path / "b.csv").write_text("name\n" + "later\n" * 500)
    rows = with_row_order(read_raw_csv(spark, str(tmp_path))).orderBy("record_id").collect()
    assert [r["name"] for r in rows[:3]] == ["first", "second", "later"] and len({r["record_id"] for r in rows}) == 502
