"""Data-health jobs over the model-ready table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.columns import (CATEGORICAL, LABEL, NUMERIC, PARSED_NUMERIC, PREVIEW, STRING_COLUMNS, TEXT,
                              WATCHLIST)
from riskloom.operators.association import word_associations
from riskloom.operators.conform import conform_companies
from riskloom.operators.labels import audit_text_leakage as audit
from riskloom.operators.profile import health_report, numeric_profile, profile, require_label
from riskloom.operators.summaries import load_history, store_summaries
from riskloom.plans.company_jobs import MODEL_READY_SQL, model_ready_table, raw_companies
from riskloom.plans.prepare import first_records
from riskloom.session import run_folder


def _ranked(df: DataFrame, order, k: int = 20) -> DataFrame:
    top = df.orderBy(*order).limit(k).coalesce(1)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def non_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = numeric_profile(model_ready_table(spark, sf_dir)).select("column_name", "non_null")
    return _ranked(p, [F.col("non_null").asc(), F.col("column_name").asc()])


def missing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = numeric_profile(model_ready_table(spark, sf_dir)).select(
        "column_name", ((F.col("rows") - F.col("non_null")) / F.col("rows")).alias("missing_rate"))
    return _ranked(p, [F.col("missing_rate").desc(), F.col("column_name").asc()])


def all_null_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = model_ready_table(spark, sf_dir)
    p = profile(mr, [c for c in NUMERIC + CATEGORICAL if c in mr.columns])
    return p.where(F.col("non_null") == 0).select("column_name", "kind")


def preview_rows(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    return model_ready_table(spark, sf_dir).select(*PREVIEW).orderBy("row_id").limit(k)


def watchlist_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = model_ready_table(spark, sf_dir)
    return profile(mr, [c for c in WATCHLIST if c in mr.columns]).select("column_name", "non_null")


def failure_rate_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = model_ready_table(spark, sf_dir)
    return mr.groupBy("sector", "region").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("failures")
    ).withColumn("failure_rate", F.col("failures") / F.col("rows"))


def find_leaky_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which words of the raw descriptions go with the outcome more than chance explains."""
    companies = first_records(raw_companies(spark, sf_dir), ["description"])
    return word_associations(companies.select("label", F.col("description").alias("text")))


def load_health_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How filled, varied and large each column is in each load and in all loads up to it, from stored summaries."""
    records = conform_companies(raw_companies(spark, sf_dir), keep=["source_file", "loaded_at"])
    path = run_folder(spark, "load_health_history") + "/summaries"
    store_summaries(records, path, list(PARSED_NUMERIC), STRING_COLUMNS)
    return load_history(spark.read.parquet(path))


def feature_health_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column; the table is written under the run folder and returned read back."""
    report = health_report(model_ready_table(spark, sf_dir))
    out = run_folder(spark, "feature_health_report") + "/profile"
    report.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def table_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = model_ready_table(spark, sf_dir)
    require_label(mr)
    cols = [c for c in mr.columns if c != "row_id"]
    return mr.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(cols)).alias("columns"),
        F.lit(sum(c in cols for c in NUMERIC)).alias("numeric_columns"),
        F.lit(sum(c in cols for c in CATEGORICAL)).alias("categorical_columns"),
        F.lit(sum(c in cols for c in TEXT)).alias("text_columns"),
        F.lit(LABEL in cols).alias("has_label"))


def audit_text_leakage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit(model_ready_table(spark, sf_dir), TEXT)


# ---------------------------------------------------------------- the same results in DuckDB SQL

_NUM_LONG = f"""SELECT unnest([{", ".join(repr(c) for c in NUMERIC)}]) AS column_name,
       unnest([{", ".join(NUMERIC)}]) AS x FROM ({MODEL_READY_SQL})"""

NON_NULL_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(x), column_name) AS INTEGER) AS rank, column_name, count(x) AS non_null
FROM ({_NUM_LONG}) GROUP BY column_name ORDER BY count(x), column_name LIMIT 20"""

MISSING_RATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg(CASE WHEN x IS NULL THEN 1.0 ELSE 0.0 END) DESC, column_name) AS INTEGER)
       AS rank, column_name, avg(CASE WHEN x IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate
FROM ({_NUM_LONG}) GROUP BY column_name ORDER BY missing_rate DESC, column_name LIMIT 20"""

ALL_NULL_COLUMNS_SQL = f"""
SELECT column_name, 'numeric' AS kind FROM ({_NUM_LONG}) GROUP BY column_name HAVING count(x) = 0
UNION ALL
SELECT column_name, 'categorical' FROM (
  SELECT unnest(['sector', 'stage', 'region', 'business_model']) AS column_name,
         unnest([sector, stage, region, business_model]) AS v FROM ({MODEL_READY_SQL}))
GROUP BY column_name HAVING count(v) = 0"""

PREVIEW_ROWS_SQL = f"SELECT {', '.join(PREVIEW)} FROM ({MODEL_READY_SQL}) ORDER BY row_id LIMIT 5"

WATCHLIST_COUNTS_SQL = f"""
SELECT unnest([{", ".join(repr(c) for c in WATCHLIST)}]) AS column_name,
       unnest([{", ".join(f"count({c})" for c in WATCHLIST)}]) AS non_null FROM ({MODEL_READY_SQL})"""

FAILURE_RATE_BY_SEGMENT_SQL = f"""
SELECT sector, region, count(*) AS rows, count(*) FILTER (WHERE failed_within_24_months = 1) AS failures,
       count(*) FILTER (WHERE failed_within_24_months = 1) / count(*) AS failure_rate
FROM ({MODEL_READY_SQL}) GROUP BY sector, region"""

_ALL_COLS = ["startup_name", "sector", "stage", "region", "business_model"] + NUMERIC[:17] + NUMERIC[17:] + TEXT + [LABEL]


def _kind_sql(c: str) -> str:
    from riskloom.operators.profile import column_kind
    return column_kind(c)


FEATURE_HEALTH_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_kind_sql(c)}' AS kind, count({c}) AS non_null, "
    f"(count(*) - count({c})) / count(*) AS missing_rate, count({c}) = 0 AS all_null FROM ({MODEL_READY_SQL})"
    for c in _ALL_COLS)

TABLE_SUMMARY_SQL = f"""SELECT count(*) AS rows, 40 AS columns, 31 AS numeric_columns, 4 AS categorical_columns,
       3 AS text_columns, true AS has_label FROM ({MODEL_READY_SQL})"""

AUDIT_TEXT_LEAKAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_matches({c}, '(?i)(acquired|closed|failed|bankrupt|ipo|shutdown)')) AS rows_hit, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '(?i)(acquired|closed|failed|bankrupt|ipo|shutdown)')) > 0 AS potential_leak "
    f"FROM ({MODEL_READY_SQL})" for c in TEXT)
