"""Jobs that write and read back the model-ready table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import MODEL_READY, NUMERIC
from riskloom.plans.company_jobs import MODEL_READY_SQL, model_ready_table
from riskloom.session import run_folder
from riskloom.sources.sinks import read_csv, write_csv

_TYPES = {c: "double" for c in NUMERIC} | {"failed_within_24_months": "int"}
MODEL_READY_SCHEMA = "row_id bigint, " + ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in MODEL_READY)


def export_model_ready_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the model-ready table as headed CSV and read it back with its schema."""
    out = run_folder(spark, "export_model_ready_csv") + "/model_ready_csv"
    write_csv(model_ready_table(spark, sf_dir), out)
    return read_csv(spark, out, MODEL_READY_SCHEMA)


EXPORT_MODEL_READY_CSV_SQL = MODEL_READY_SQL
