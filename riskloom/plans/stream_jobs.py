"""Streaming jobs over the request log, run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.request_jobs import REQUEST_REPORT_SCHEMA, SCORE_REQUESTS_SQL, load_model
from riskloom.session import run_folder
from riskloom.sources.tables import table_path
from riskloom.streaming import request_stream as rs


def score_request_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the request log as a stream (available-now trigger) and return the appended output."""
    folder = run_folder(spark, "score_request_stream")
    model = load_model(spark, sf_dir, "baseline")
    query = rs.start_scoring(spark, table_path(sf_dir, "scoring_request"), model, folder + "/scores",
                             folder + "/quarantine", folder + "/checkpoint")
    rs.run_to_end(query)
    return spark.read.schema(REQUEST_REPORT_SCHEMA).parquet(folder + "/scores").drop("batch_id")


def stream_band_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly request counts per risk band over the request stream."""
    folder = run_folder(spark, "stream_band_counts")
    model = load_model(spark, sf_dir, "baseline")
    q = rs.start_band_counts(spark, table_path(sf_dir, "scoring_request"), model, folder + "/counts",
                             folder + "/checkpoint")
    rs.run_to_end(q)
    return rs.current_band_counts(spark, folder + "/counts")


SCORE_REQUEST_STREAM_SQL = SCORE_REQUESTS_SQL

STREAM_BAND_COUNTS_SQL = f"""
SELECT date_trunc('hour', r.sent_at) AS window_start, date_trunc('hour', r.sent_at) + INTERVAL 1 HOUR AS window_end,
       s.risk_band, count(*) AS requests
FROM ({SCORE_REQUESTS_SQL}) s
JOIN (SELECT DISTINCT request_id, sent_at FROM scoring_request) r USING (request_id)
GROUP BY 1, 2, 3"""
