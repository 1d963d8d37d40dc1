"""Jobs over raw company records: conform, label, dedupe, derive, prepare.

Each job takes (spark, data folder) and returns a DataFrame. The *_SQL
constants state the same results in DuckDB SQL over the input tables; the
test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.columns import DERIVED_NUMERIC, PARSED_NUMERIC
from riskloom.functions.region import backfilled_region, region_from_location
from riskloom.functions.text import clean_label
from riskloom.operators.conform import conform_companies as conform_records
from riskloom.operators.dedupe import duplicate_count, duplicate_report
from riskloom.operators.features import derived_columns, rendered_texts
from riskloom.operators.labels import derive_labels as label_records
from riskloom.operators.labels import label_balance as balance_of
from riskloom.operators.labels import stage_leak_summary
from riskloom.plans import sqltext as q
from riskloom.plans.prepare import labelled_records, model_ready
from riskloom.plans.prepare import prepare_companies as prepare_and_write
from riskloom.session import run_folder, staged
from riskloom.sources.tables import read_table

_PASS_THROUGH = ["location", "first_funding_at", "last_funding_at", "state_code"]


def raw_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "startup_raw")


def model_ready_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The model-ready table as a lazy plan over startup_raw."""
    return model_ready(raw_companies(spark, sf_dir))


def staged_model_ready(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    """The model-ready table written once under the job's run folder, for jobs that make several passes."""
    return staged(model_ready_table(spark, sf_dir), job)


def record_table(raw: DataFrame) -> DataFrame:
    """Every raw record conformed, with backfilled region, derived numbers and rendered texts.

    A pure projection (no shuffle); each job selects what it reports and
    Catalyst prunes the rest, down to the columns read from the scan.
    """
    base = conform_records(raw, keep=_PASS_THROUGH)
    base = base.withColumn("region", backfilled_region(F.col("state_code"), F.col("location")))
    base = base.withColumns(derived_columns(base.columns))
    return base.withColumns(rendered_texts(True))


def prepare_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the model-ready table, write it under the run folder and return it read back."""
    out = run_folder(spark, "prepare_companies") + "/model_ready"
    return prepare_and_write(raw_companies(spark, sf_dir), output_path=out)


def conform_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform_records(raw_companies(spark, sf_dir))


def derive_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return label_records(raw_companies(spark, sf_dir))


def label_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return balance_of(label_records(raw_companies(spark, sf_dir)))


def mask_leaky_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stage_leak_summary(labelled_records(raw_companies(spark, sf_dir)))


def dedupe_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    labelled = labelled_records(raw_companies(spark, sf_dir)).withColumnRenamed("_name", "startup_name")
    return duplicate_report(labelled, "startup_name", "row_id").select(
        "startup_name", "kept_row_id", "rows", "removed")


def derive_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return record_table(raw_companies(spark, sf_dir)).select("row_id", *DERIVED_NUMERIC)


def map_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = raw_companies(spark, sf_dir)
    return raw.select(F.col("record_id").alias("row_id"),
                      region_from_location(F.col("location")).alias("region_from_location"))


def backfill_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = raw_companies(spark, sf_dir)
    return raw.select(F.col("record_id").alias("row_id"),
                      backfilled_region(F.col("state_code"), F.col("location")).alias("region"))


def render_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return record_table(raw_companies(spark, sf_dir)).select(
        "row_id", "description", "founder_bios", "recent_update")


def duplicate_name_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records repeating an earlier name, raw and cleaned; null names count as one value."""
    raw = raw_companies(spark, sf_dir)
    clean = clean_label(F.col("name"))
    counts = duplicate_count(raw, {"raw_duplicates": F.col("name"), "clean_duplicates": clean})
    unknown = raw.agg(F.count_if(clean == "unknown").alias("unknown_rows"))
    return counts.crossJoin(unknown)


def status_value_counts(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The k most common raw status values as stored, null included."""
    raw = raw_companies(spark, sf_dir)
    counts = raw.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("status").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k).coalesce(1)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "status", "rows")


# ---------------------------------------------------------------- the same results in DuckDB SQL

_NUMBER_SQL = ",\n  ".join(f"{q.number(raw)} AS {name}" for name, raw in PARSED_NUMERIC.items())
_LABEL_SQL = (
    f"(CASE WHEN lower({q.strip('status')}) IN ('closed', 'failed', 'shutdown', 'shut down', 'dead', "
    f"'inactive', 'bankrupt') THEN 1 WHEN lower({q.strip('status')}) IN ('operating', 'active', "
    f"'acquired', 'ipo', 'public', 'running', 'live') THEN 0 END)"
)
_REGION_SQL = (f"(CASE WHEN {q.clean_label('state_code')} = 'unknown' THEN "
               f"{q.region_from_location('location')} ELSE {q.clean_label('state_code')} END)")

CONFORMED_RECORDS_SQL = f"""
SELECT record_id AS row_id,
  {q.clean_label('name')} AS startup_name,
  {q.clean_label('category_code')} AS sector,
  {q.clean_label('funding_round_code')} AS stage,
  {q.clean_label('state_code')} AS region,
  {q.clean_label('business_model')} AS business_model,
  {_NUMBER_SQL}
FROM startup_raw"""

CONFORM_COMPANIES_SQL = CONFORMED_RECORDS_SQL

DERIVE_LABELS_SQL = f"SELECT record_id AS row_id, CAST({_LABEL_SQL} AS INTEGER) AS label FROM startup_raw"

LABEL_BALANCE_SQL = f"SELECT label, count(*) AS rows FROM ({DERIVE_LABELS_SQL}) GROUP BY label"

MASK_LEAKY_STAGE_SQL = f"""
SELECT count(*) FILTER (WHERE lower({q.strip('funding_round_code')}) IN
         ('acquired', 'closed', 'failed', 'ipo', 'operating')) AS leaky_rows,
       count(*) FILTER (WHERE lower({q.strip('funding_round_code')}) IN
         ('acquired', 'closed', 'failed', 'ipo', 'operating')) > 0 AS stage_masked
FROM startup_raw WHERE {_LABEL_SQL} IN (0, 1)"""

DEDUPE_COMPANIES_SQL = f"""
SELECT {q.clean_label('name')} AS startup_name, min(record_id) AS kept_row_id,
       count(*) AS rows, count(*) - 1 AS removed
FROM startup_raw WHERE {_LABEL_SQL} IN (0, 1) GROUP BY 1"""

RECORD_TABLE_SQL = f"""
WITH c AS (
  SELECT r.record_id AS row_id, c.* EXCLUDE (row_id, region), {_REGION_SQL} AS region,
         r.location, r.first_funding_at, r.last_funding_at
  FROM startup_raw r JOIN ({CONFORMED_RECORDS_SQL}) c ON c.row_id = r.record_id
), d AS (
  SELECT *, 2026 - founded_year AS company_age_years,
    CASE WHEN funding_rounds > 0 THEN funding_total_usd / funding_rounds END AS funding_per_round_usd,
    CASE WHEN 2026 - founded_year > 0 THEN milestones / (2026 - founded_year) END AS milestones_per_year,
    CAST(year({q.date('first_funding_at')}) AS DOUBLE) - founded_year AS years_to_first_funding,
    CAST(year({q.date('last_funding_at')}) AS DOUBLE) - founded_year AS years_to_last_funding
  FROM c
)
SELECT *,
  'Startup ' || startup_name || ' operates in ' || sector || ' and is based in ' ||
    (CASE WHEN coalesce({q.strip('location')}, '') <> '' THEN {q.strip('location')} ELSE region END) || '.'
    AS description,
  'The company has ' || {q.integer_text('relationships')} || ' relationships, ' ||
    {q.integer_text('milestones')} || ' milestones, and ' || {q.integer_text('funding_rounds')} ||
    ' funding rounds.' AS founder_bios,
  'Founded in ' || {q.integer_text('founded_year')} || ', with total funding of ' ||
    {q.integer_text('funding_total_usd')} || ' USD and company age of ' ||
    {q.integer_text('company_age_years')} || ' years.' AS recent_update
FROM d"""

DERIVE_FEATURES_SQL = f"""
SELECT row_id, company_age_years, funding_per_round_usd, milestones_per_year,
       years_to_first_funding, years_to_last_funding
FROM ({RECORD_TABLE_SQL})"""

MAP_REGION_SQL = f"SELECT record_id AS row_id, {q.region_from_location('location')} AS region_from_location FROM startup_raw"

BACKFILL_REGION_SQL = f"SELECT record_id AS row_id, {_REGION_SQL} AS region FROM startup_raw"

RENDER_TEXTS_SQL = f"SELECT row_id, description, founder_bios, recent_update FROM ({RECORD_TABLE_SQL})"

MODEL_READY_SQL = f"""
WITH rec AS (
  SELECT t.*, CAST({_LABEL_SQL} AS INTEGER) AS failed_within_24_months,
         lower({q.strip('funding_round_code')}) IN ('acquired', 'closed', 'failed', 'ipo', 'operating') AS leaky
  FROM ({RECORD_TABLE_SQL}) t JOIN startup_raw r ON r.record_id = t.row_id
), labelled AS (
  SELECT * FROM rec WHERE failed_within_24_months IN (0, 1)
), masked AS (
  SELECT coalesce(bool_or(leaky), false) AS m FROM labelled
), firsts AS (
  SELECT * FROM labelled QUALIFY row_number() OVER (PARTITION BY startup_name ORDER BY row_id) = 1
)
SELECT row_id, startup_name, sector,
  CASE WHEN (SELECT m FROM masked) THEN NULL ELSE stage END AS stage,
  region, business_model, founded_year, team_size, founder_count, founder_experience_years,
  has_technical_founder, funding_total_usd, monthly_burn_usd, runway_months, revenue_growth_pct,
  customer_growth_pct, churn_pct, burn_multiple, annual_revenue_run_rate, funding_rounds, milestones,
  relationships, avg_participants, company_age_years, funding_per_round_usd, milestones_per_year,
  years_to_first_funding, years_to_last_funding, has_vc, has_angel, has_roundA, has_roundB,
  has_roundC, has_roundD, is_top500, latitude, longitude, description, founder_bios, recent_update,
  failed_within_24_months
FROM firsts"""

PREPARE_COMPANIES_SQL = MODEL_READY_SQL

DUPLICATE_NAME_COUNT_SQL = f"""
SELECT count(*) - count(DISTINCT coalesce(name, chr(0) || 'null')) - 0 AS raw_duplicates,
       count(*) - count(DISTINCT {q.clean_label('name')}) AS clean_duplicates,
       count(*) FILTER (WHERE {q.clean_label('name')} = 'unknown') AS unknown_rows
FROM startup_raw"""

STATUS_VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, status ASC NULLS FIRST) AS INTEGER) AS rank, status, rows
FROM (SELECT status, count(*) AS rows FROM startup_raw GROUP BY status)
ORDER BY rows DESC, status ASC NULLS FIRST LIMIT 20"""
