"""Scoring, reasons, evaluation and report jobs over the model-ready table.

The models are read from the risk_model table (one parameter table per
model_id). Scoring is a projection; evaluation is a handful of aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.columns import CATEGORICAL, LABEL, NUMERIC
from riskloom.functions import rules
from riskloom.operators import evaluate
from riskloom.operators.model import LinearModel, score
from riskloom.operators.segments import blind_spots
from riskloom.operators.vectors import attach_vectors
from riskloom.plans.company_jobs import MODEL_READY_SQL, model_ready_table
from riskloom.session import run_folder, staged
from riskloom.sources.tables import read_table

REPORT_SCHEMA = (
    "row_id bigint, startup_name string, model_mode string, predicted_label int, "
    "predicted_outcome string, failure_probability double, survival_probability double, "
    "risk_band string, top_risk_factors array<string>, positive_signals array<string>, "
    "recommendations array<string>"
)


def load_model(spark: SparkSession, sf_dir: str, model_id: str) -> LinearModel:
    return LinearModel.from_table(read_table(spark, sf_dir, "risk_model"), model_id)


def scored_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model-ready rows with margin, failure_probability and predicted_label."""
    return score(model_ready_table(spark, sf_dir), load_model(spark, sf_dir, "baseline"))


def scored_embedding(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = attach_vectors(model_ready_table(spark, sf_dir), read_table(spark, sf_dir, "text_vector"))
    return score(mr, load_model(spark, sf_dir, "embedding"), vector_col="vector")


def score_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scored_baseline(spark, sf_dir).select("row_id", "margin", "failure_probability", "predicted_label")


def score_embedding_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scored_embedding(spark, sf_dir).select("row_id", "margin", "failure_probability", "predicted_label")


def risk_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scored_baseline(spark, sf_dir).select("row_id", rules.risk_band("failure_probability").alias("risk_band"))


def risk_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_ready_table(spark, sf_dir).select("row_id", rules.top_risk_factors().alias("top_risk_factors"))


def positive_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_ready_table(spark, sf_dir).select("row_id", rules.positive_signals().alias("positive_signals"))


def recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model_ready_table(spark, sf_dir).select("row_id", rules.recommendations().alias("recommendations"))


def risk_report(scored: DataFrame, model_mode: str, key: str = "row_id") -> DataFrame:
    """Prediction report per scored row: outcome, rounded probabilities, band and reasons."""
    p = F.col("failure_probability")
    return scored.select(
        key, "startup_name", F.lit(model_mode).alias("model_mode"), "predicted_label",
        rules.predicted_outcome("predicted_label").alias("predicted_outcome"),
        F.round(p, 4).alias("failure_probability"), F.round(F.lit(1.0) - p, 4).alias("survival_probability"),
        rules.risk_band(p).alias("risk_band"), rules.top_risk_factors().alias("top_risk_factors"),
        rules.positive_signals().alias("positive_signals"), rules.recommendations().alias("recommendations"),
    )


def company_risk_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagship report: probability, outcome, band, risk factors, signals and actions per company."""
    return risk_report(scored_baseline(spark, sf_dir), "baseline")


def risk_factor_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many companies each reported risk factor applies to, and their share of all companies.

    Counts codes in the reported (first four) factors, so it shows which
    warning signs dominate the report; one partial aggregate over the
    exploded arrays.
    """
    report = model_ready_table(spark, sf_dir).select(rules.top_risk_factors().alias("f"))
    total = report.agg(F.count(F.lit(1)).alias("n"))
    counts = report.select(F.explode("f").alias("risk_factor")).groupBy("risk_factor").agg(
        F.count(F.lit(1)).alias("companies"))
    return counts.crossJoin(F.broadcast(total)).select(
        "risk_factor", "companies", (F.col("companies") / F.col("n")).alias("share"))


def band_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per risk band of the baseline model: companies, mean predicted and observed failure rate."""
    scored = scored_baseline(spark, sf_dir)
    return scored.groupBy(rules.risk_band("failure_probability").alias("risk_band")).agg(
        F.count(F.lit(1)).alias("companies"), F.avg("failure_probability").alias("mean_probability"),
        F.avg(F.col("failed_within_24_months").cast("double")).alias("failure_rate"))


def find_model_blind_spots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kinds of company where the baseline's probabilities miss the failures by more than chance explains."""
    scored = scored_baseline(spark, sf_dir).select(*CATEGORICAL, F.col("failure_probability").alias("probability"),
                                                   F.col(LABEL).alias("label"))
    return blind_spots(scored, CATEGORICAL)


def _labelled_scores(spark, sf_dir, embedding=False):
    scored = scored_embedding(spark, sf_dir) if embedding else scored_baseline(spark, sf_dir)
    return scored.select(F.col("failed_within_24_months").alias("label"), "failure_probability", "predicted_label")


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(_labelled_scores(spark, sf_dir))


def binary_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate.binary_metrics(evaluate.confusion_matrix(_labelled_scores(spark, sf_dir)))


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate.roc_auc(_labelled_scores(spark, sf_dir), score="failure_probability")


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate.approx_roc_auc(_labelled_scores(spark, sf_dir), score="failure_probability")


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate.classification_report(evaluate.confusion_matrix(_labelled_scores(spark, sf_dir)))


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both models scored over one staged copy of the model-ready rows with their vectors."""
    mr = staged(attach_vectors(model_ready_table(spark, sf_dir), read_table(spark, sf_dir, "text_vector")),
                "compare_models")
    label = F.col("failed_within_24_months").alias("label")
    base = score(mr, load_model(spark, sf_dir, "baseline"), keep=["failed_within_24_months"]).select(
        label, "failure_probability", "predicted_label")
    emb = score(mr, load_model(spark, sf_dir, "embedding"), vector_col="vector",
                keep=["failed_within_24_months", "vector"]).select(label, "failure_probability", "predicted_label")
    return evaluate.compare_metrics(evaluate.metric_row(emb), evaluate.metric_row(base))


def coefficient_ranking(params: DataFrame) -> DataFrame:
    """Coefficients by absolute size within each model, intercepts left out."""
    w = Window.partitionBy("model_id").orderBy(F.col("abs_weight").desc(), F.col("output_name"))
    return (params.where(F.col("block") != "intercept")
            .select("model_id", "output_name", "weight", F.abs("weight").alias("abs_weight"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def coefficient_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank coefficients and write them as a headed CSV; returns the written table."""
    ranked = coefficient_ranking(read_table(spark, sf_dir, "risk_model"))
    out = run_folder(spark, "coefficient_importance") + "/coefficients_csv"
    ranked.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return spark.read.schema("model_id string, output_name string, weight double, abs_weight double, rank int") \
        .option("header", True).csv(out)


def write_predictions_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the risk report as JSON lines keeping null fields; read it back with its schema."""
    from riskloom.sources.sinks import read_json_lines, write_json_lines

    out = run_folder(spark, "write_predictions_json") + "/predictions_json"
    write_json_lines(company_risk_report(spark, sf_dir), out)
    return read_json_lines(spark, out, REPORT_SCHEMA)


# ---------------------------------------------------------------- the same results in DuckDB SQL

_NUMS = ", ".join(NUMERIC)
_NUM_NAMES = ", ".join(f"'{c}'" for c in NUMERIC)


def model_margin_sql(model_id: str, with_vectors: bool = False) -> str:
    """DuckDB: per model-ready row the margin of a risk_model model (long-form join)."""
    emb = ""
    if with_vectors:
        emb = f"""
  UNION ALL
  SELECT mr.row_id, m.weight * coalesce((coalesce(CAST(tv.vector[CAST(substr(m.feature, 5) AS INTEGER) + 1] AS DOUBLE),
         m.fill_number) - m.center) / m.scale, 0.0)
  FROM mr LEFT JOIN (SELECT DISTINCT record_id, vector FROM text_vector WHERE encoder = 'enc-text-v1') tv
    ON tv.record_id = mr.row_id CROSS JOIN (SELECT * FROM m WHERE block = 'emb') m"""
    return f"""
WITH mr AS ({MODEL_READY_SQL}),
m AS (SELECT * FROM risk_model WHERE model_id = '{model_id}'),
nums AS (SELECT row_id, unnest([{_NUM_NAMES}]) AS feature, unnest([{_NUMS}]) AS x FROM mr),
cats AS (SELECT row_id, unnest(['sector', 'stage', 'region', 'business_model']) AS feature,
                unnest([sector, stage, region, business_model]) AS v FROM mr),
pr AS (SELECT mr.row_id, m.* FROM mr CROSS JOIN m WHERE m.block IN ('num', 'cat')),
terms AS (
  SELECT pr.row_id, pr.weight * coalesce(CASE WHEN pr.block = 'num'
           THEN (coalesce(n.x, pr.fill_number) - pr.center) / pr.scale
           ELSE CASE WHEN coalesce(c.v, pr.fill_text) = pr.category THEN 1.0 ELSE 0.0 END END, 0.0) AS t
  FROM pr LEFT JOIN nums n ON pr.block = 'num' AND n.row_id = pr.row_id AND n.feature = pr.feature
          LEFT JOIN cats c ON pr.block = 'cat' AND c.row_id = pr.row_id AND c.feature = pr.feature{emb}
),
margins AS (
  SELECT mr.row_id, (SELECT sum(weight) FROM m WHERE block = 'intercept') + coalesce(sum(t), 0) AS margin
  FROM mr LEFT JOIN terms USING (row_id) GROUP BY mr.row_id
)
SELECT row_id, margin, 1 / (1 + exp(-margin)) AS failure_probability,
       CAST(1 / (1 + exp(-margin)) > 0.5 AS INTEGER) AS predicted_label
FROM margins"""


SCORE_BASELINE_SQL = model_margin_sql("baseline")
SCORE_EMBEDDING_VECTORS_SQL = model_margin_sql("embedding", with_vectors=True)

_BAND = ("CASE WHEN failure_probability >= 0.7 THEN 'high' WHEN failure_probability >= 0.4 THEN 'medium' "
         "WHEN failure_probability IS NOT NULL THEN 'low' END")
RISK_BAND_SQL = f"SELECT row_id, {_BAND} AS risk_band FROM ({SCORE_BASELINE_SQL})"


def _codes(arms: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in arms)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_F, _R, _M = "coalesce(funding_total_usd, 0)", "coalesce(funding_rounds, 0)", "coalesce(milestones, 0)"
_A = "coalesce(company_age_years, 0)"
_SECTOR, _STAGE = "lower(coalesce(sector, ''))", "lower(coalesce(stage, ''))"


def _flag(c):
    return f"trunc(coalesce({c}, 0))"


_RISK = _codes([
    ("no_funding", f"{_F} <= 0"), ("low_funding", f"{_F} > 0 AND {_F} < 500000"),
    ("no_rounds", f"{_R} <= 0"), ("no_milestones", f"{_M} <= 0"),
    ("slow_milestones", f"coalesce(milestones_per_year, 0) < 0.5 AND {_A} >= 3"),
    ("small_network", "coalesce(relationships, 0) < 3"),
    ("few_participants", f"coalesce(avg_participants, 0) < 1.5 AND {_R} > 0"),
    ("late_first_funding", "coalesce(years_to_first_funding, 0) > 3"),
    ("old_and_stalled", f"{_A} >= 8 AND {_M} <= 1"), ("no_vc", f"{_flag('has_vc')} <> 1"),
    ("thin_pre_seed", f"{_STAGE} = 'pre_seed' AND {_F} < 250000"),
    ("stage_ahead", f"{_STAGE} IN ('series_a', 'series_b') AND {_M} < 2"),
    ("thin_biotech", f"{_SECTOR} = 'biotech' AND {_F} < 1000000"),
    ("idle_fast_sector", f"{_SECTOR} IN ('software', 'web', 'mobile') AND {_M} = 0"),
])
_SIGNALS = _codes([
    ("large_funding", f"{_F} >= 10000000"), ("many_rounds", f"{_R} >= 3"), ("many_milestones", f"{_M} >= 4"),
    ("fast_milestones", "coalesce(milestones_per_year, 0) >= 1"),
    ("large_network", "coalesce(relationships, 0) >= 10"),
    ("many_participants", "coalesce(avg_participants, 0) >= 3"),
    ("quick_first_funding", f"{_R} > 0 AND coalesce(years_to_first_funding, 0) <= 1"),
    ("vc_backed", f"{_flag('has_vc')} = 1"), ("angel_backed", f"{_flag('has_angel')} = 1"),
    ("round_a", f"{_flag('has_roundA')} = 1"), ("round_b", f"{_flag('has_roundB')} = 1"),
    ("late_rounds", f"{_flag('has_roundC')} = 1 OR {_flag('has_roundD')} = 1"),
    ("top_500", f"{_flag('is_top500')} = 1"),
])
_ACTIONS = _codes([
    ("raise_funding", f"{_F} <= 0"), ("hit_milestones", f"{_M} <= 0"),
    ("review_strategy", f"{_A} >= 8 AND {_M} <= 1"),
])
TOP_RISK_FACTORS_SQL_EXPR = f"(CASE WHEN len({_RISK}) = 0 THEN ['balanced'] ELSE {_RISK}[1:4] END)"
POSITIVE_SIGNALS_SQL_EXPR = f"({_SIGNALS}[1:4])"
RECOMMENDATIONS_SQL_EXPR = f"(CASE WHEN len({_ACTIONS}) = 0 THEN ['keep_improving'] ELSE {_ACTIONS} END)"

RISK_FACTORS_SQL = f"SELECT row_id, {TOP_RISK_FACTORS_SQL_EXPR} AS top_risk_factors FROM ({MODEL_READY_SQL})"
POSITIVE_SIGNALS_SQL = f"SELECT row_id, {POSITIVE_SIGNALS_SQL_EXPR} AS positive_signals FROM ({MODEL_READY_SQL})"
RECOMMENDATIONS_SQL = f"SELECT row_id, {RECOMMENDATIONS_SQL_EXPR} AS recommendations FROM ({MODEL_READY_SQL})"

COMPANY_RISK_REPORT_SQL = f"""
SELECT mr.row_id, startup_name, 'baseline' AS model_mode, predicted_label,
  CASE WHEN predicted_label = 1 THEN 'fail_within_24_months' ELSE 'survive_24_months' END AS predicted_outcome,
  round(failure_probability, 4) AS failure_probability, round(1 - failure_probability, 4) AS survival_probability,
  {_BAND} AS risk_band, {TOP_RISK_FACTORS_SQL_EXPR} AS top_risk_factors,
  {POSITIVE_SIGNALS_SQL_EXPR} AS positive_signals, {RECOMMENDATIONS_SQL_EXPR} AS recommendations
FROM ({MODEL_READY_SQL}) mr JOIN ({SCORE_BASELINE_SQL}) s ON s.row_id = mr.row_id"""

WRITE_PREDICTIONS_JSON_SQL = COMPANY_RISK_REPORT_SQL

_LABELLED = f"""SELECT mr.failed_within_24_months AS label, s.failure_probability, s.predicted_label
FROM ({MODEL_READY_SQL}) mr JOIN ({SCORE_BASELINE_SQL}) s ON s.row_id = mr.row_id"""

CONFUSION_MATRIX_SQL = f"""
SELECT count(*) FILTER (WHERE label = 0 AND predicted_label = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND predicted_label = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND predicted_label = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND predicted_label = 1) AS tp
FROM ({_LABELLED})"""

_METRICS_FROM_CM = """
SELECT coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM (SELECT CAST(tn AS DOUBLE) tn, CAST(fp AS DOUBLE) fp, CAST(fn AS DOUBLE) fn, CAST(tp AS DOUBLE) tp
      FROM ({cm}))"""
BINARY_METRICS_SQL = _METRICS_FROM_CM.format(cm=CONFUSION_MATRIX_SQL)


def _auc_sql(labelled: str) -> str:
    return f"""
WITH s AS (SELECT label, round(failure_probability, 9) AS s FROM ({labelled}) WHERE label IN (0, 1)),
pairs AS (
  SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) AS u
  FROM (SELECT s FROM s WHERE label = 1) p CROSS JOIN (SELECT s FROM s WHERE label = 0) n
),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM s)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS roc_auc, n_pos, n_neg FROM pairs, c"""


ROC_AUC_SQL = _auc_sql(_LABELLED)

CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS (SELECT CAST(tn AS DOUBLE) tn, CAST(fp AS DOUBLE) fp, CAST(fn AS DOUBLE) fn, CAST(tp AS DOUBLE) tp
            FROM ({CONFUSION_MATRIX_SQL})),
k AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) p0, coalesce(tn / nullif(tn + fp, 0), 0) r0,
             coalesce(tp / nullif(tp + fp, 0), 0) p1, coalesce(tp / nullif(tp + fn, 0), 0) r1,
             tn + fp s0, tp + fn s1, tn + fp + fn + tp n FROM cm),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) f1,
             coalesce((tp + tn) / nullif(n, 0), 0) acc FROM k)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0),
  CAST(n AS BIGINT) FROM f"""

COEFFICIENT_IMPORTANCE_SQL = """
SELECT model_id, output_name, weight, abs(weight) AS abs_weight,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY abs(weight) DESC, output_name) AS INTEGER) AS rank
FROM risk_model WHERE block <> 'intercept'"""

_EMB_LABELLED = f"""SELECT mr.failed_within_24_months AS label, s.failure_probability, s.predicted_label
FROM ({MODEL_READY_SQL}) mr JOIN ({SCORE_EMBEDDING_VECTORS_SQL}) s ON s.row_id = mr.row_id"""


def _metric_rows_sql(labelled: str) -> str:
    cm = CONFUSION_MATRIX_SQL.replace(_LABELLED, labelled)
    return f"""SELECT * FROM ({_METRICS_FROM_CM.format(cm=cm)}) CROSS JOIN (SELECT roc_auc FROM ({_auc_sql(labelled)}))"""


COMPARE_MODELS_SQL = f"""
WITH b AS (UNPIVOT ({_metric_rows_sql(_LABELLED)}) ON accuracy, precision, recall, f1, roc_auc
           INTO NAME metric VALUE baseline),
e AS (UNPIVOT ({_metric_rows_sql(_EMB_LABELLED)}) ON accuracy, precision, recall, f1, roc_auc
      INTO NAME metric VALUE embedding)
SELECT e.metric, coalesce(b.baseline, 0.0) AS baseline, e.embedding,
       round(e.embedding - coalesce(b.baseline, 0.0), 6) AS delta
FROM e LEFT JOIN b USING (metric)"""

RISK_FACTOR_FREQUENCY_SQL = f"""
WITH r AS (SELECT {TOP_RISK_FACTORS_SQL_EXPR} AS f FROM ({MODEL_READY_SQL}))
SELECT risk_factor, count(*) AS companies, count(*) / (SELECT count(*) FROM r) AS share
FROM (SELECT unnest(f) AS risk_factor FROM r) GROUP BY risk_factor"""

BAND_CALIBRATION_SQL = f"""
SELECT {_BAND} AS risk_band, count(*) AS companies, avg(failure_probability) AS mean_probability,
       avg(CAST(mr.failed_within_24_months AS DOUBLE)) AS failure_rate
FROM ({MODEL_READY_SQL}) mr JOIN ({SCORE_BASELINE_SQL}) s ON s.row_id = mr.row_id GROUP BY 1"""
