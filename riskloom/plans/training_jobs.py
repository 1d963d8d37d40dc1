"""Training jobs: split, fit preprocessing and logistic models, evaluate, save and reload.

Multi-pass jobs first write the model-ready table under their run folder and
read it back, so every fitting pass scans Parquet instead of recomputing the
preparation lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import CATEGORICAL, FUNDING, LABEL, OPERATING
from riskloom.operators import evaluate
from riskloom.operators import preprocess as pp
from riskloom.operators.model import score
from riskloom.operators.external import name_key
from riskloom.operators.split import grouped_split, stratified_folds
from riskloom.operators.split import stratified_split as split_rows
from riskloom.operators.train import coefficient_table, fit_logistic, load_model, save_model
from riskloom.operators.vectors import attach_vectors
from riskloom.plans.company_jobs import MODEL_READY_SQL, model_ready_table, staged_model_ready
from riskloom.plans.external_jobs import enriched_companies
from riskloom.plans.scoring_jobs import coefficient_ranking
from riskloom.session import latest_run, run_folder, staged
from riskloom.sources.sinks import write_csv
from riskloom.sources.tables import read_table

VECTOR_WIDTH = 32
EXTERNAL_NUMBERS = ["external_founded_year", "external_funding_total_usd", "external_funding_rounds",
                    "external_startup_age_years", "has_external_match"]
EXTERNAL_CATEGORIES = ["external_sector", "external_region"]
METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def materialized_model_ready(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    model_ready_table(spark, sf_dir).write.mode("overwrite").parquet(folder + "/model_ready")
    return spark.read.parquet(folder + "/model_ready")


def _with_vectors(spark, sf_dir, mr: DataFrame, folder: str) -> DataFrame:
    joined = attach_vectors(mr, read_table(spark, sf_dir, "text_vector"))
    joined.write.mode("overwrite").parquet(folder + "/model_ready_vectors")
    return spark.read.parquet(folder + "/model_ready_vectors")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = staged_model_ready(spark, sf_dir, "stratified_split").select("row_id", F.col(LABEL).alias("label"))
    return split_rows(mr, "label")


def split_related_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and test companies, with all spellings of a name that differ in case or white space on one side."""
    companies = model_ready_table(spark, sf_dir).select("row_id", name_key("startup_name").alias("group_key"),
                                                        F.col(LABEL).alias("label"))
    return grouped_split(staged(companies, "split_related_companies"), "label", "group_key")


def _stat_rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = staged_model_ready(spark, sf_dir, "impute_median")
    med = pp.fit_medians(mr, FUNDING)
    return _stat_rows(spark, [(c, m) for c, m in med.items() if m is not None], "column_name string, median double")


def approx_median_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = model_ready_table(spark, sf_dir)
    med = pp.fit_medians(mr, FUNDING, approx=True, accuracy=100_000)
    return _stat_rows(spark, [(c, m) for c, m in med.items() if m is not None], "column_name string, median double")


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    modes = pp.fit_modes(model_ready_table(spark, sf_dir), CATEGORICAL)
    return _stat_rows(spark, [(c, v, n) for c, (v, n) in modes.items()], "column_name string, mode string, rows bigint")


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = staged_model_ready(spark, sf_dir, "standardize_features")
    med = {c: m for c, m in pp.fit_medians(mr, FUNDING).items() if m is not None}
    scaling = pp.fit_scaling(mr, med)
    rows = [(c, m, s, s if s > 0 else 1.0) for c, (m, s) in scaling.items()]
    return _stat_rows(spark, rows, "column_name string, mean double, std_pop double, scale double")


def one_hot_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.level_table(model_ready_table(spark, sf_dir), CATEGORICAL)


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    w = pp.class_weights(model_ready_table(spark, sf_dir), LABEL)
    return _stat_rows(spark, [(c, n, x) for c, (n, x) in w.items()], "label int, rows bigint, weight double")


def baseline_preprocessor(train: DataFrame):
    return pp.fit_preprocessor(train, "baseline", FUNDING, CATEGORICAL)


def embedding_preprocessor(train: DataFrame):
    return pp.fit_preprocessor(train, "embedding", OPERATING, CATEGORICAL, vector_col="vector", width=VECTOR_WIDTH)


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = staged_model_ready(spark, sf_dir, "assemble_features")
    pre = baseline_preprocessor(mr)
    return mr.select("row_id", F.col(LABEL).alias("label"), pp.assemble(pre).alias("features"))


def drop_all_null_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric features of each model that hold no value in the model-ready table."""
    mr = model_ready_table(spark, sf_dir)
    cols = list(dict.fromkeys(FUNDING + OPERATING))
    counts = mr.agg(*[F.count(c).alias(c) for c in cols]).first()
    rows = [(m, c) for m, cs in (("baseline", FUNDING), ("embedding", OPERATING)) for c in cs if counts[c] == 0]
    return _stat_rows(spark, rows, "model_id string, column_name string")


def fit_baseline_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = run_folder(spark, "fit_baseline_coefficients")
    mr = materialized_model_ready(spark, sf_dir, folder)
    model = fit_logistic(mr, baseline_preprocessor(mr), LABEL)
    return coefficient_table(model, spark)


def fit_embedding_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = run_folder(spark, "fit_embedding_coefficients")
    mr = _with_vectors(spark, sf_dir, materialized_model_ready(spark, sf_dir, folder), folder)
    pre = embedding_preprocessor(mr)
    model = fit_logistic(mr, pre, LABEL, vector_col="vector")
    save_model(model, spark, folder + "/model")
    return coefficient_table(model, spark)


def _evaluate(model, test: DataFrame, vector_col=None) -> tuple[DataFrame, DataFrame]:
    scored = score(test, model, vector_col=vector_col).withColumn("label", F.col(LABEL))
    return scored, evaluate.metric_row(scored)


def enriched_preprocessor(train: DataFrame):
    return pp.fit_preprocessor(train, "enriched", FUNDING + EXTERNAL_NUMBERS, CATEGORICAL + EXTERNAL_CATEGORIES)


# how each model is fitted: its preprocessor and the column of its vectors
MODELS = {
    "baseline": (baseline_preprocessor, None),
    "embedding": (embedding_preprocessor, "vector"),
    "enriched": (enriched_preprocessor, None),
}


def _fit_and_test(train: DataFrame, test: DataFrame, model_id: str, **solver):
    preprocessor, vector_col = MODELS[model_id]
    model = fit_logistic(train, preprocessor(train), LABEL, vector_col=vector_col, **solver)
    return model, *_evaluate(model, test, vector_col)


def _written_split(mr: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    split_rows(mr, LABEL).write.mode("overwrite").parquet(folder + "/split")
    split = mr.sparkSession.read.parquet(folder + "/split")
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _with_sizes(metrics: DataFrame, train: DataFrame, test: DataFrame, *more) -> DataFrame:
    return metrics.select(*METRIC_COLUMNS, *more, F.lit(test.count()).cast("long").alias("test_rows"),
                          F.lit(train.count()).cast("long").alias("train_rows"))


def _train(spark: SparkSession, sf_dir: str, embedding: bool, folder: str):
    mr = materialized_model_ready(spark, sf_dir, folder)
    if embedding:
        mr = _with_vectors(spark, sf_dir, mr, folder)
    train, test = _written_split(mr, folder)
    model, scored, metrics = _fit_and_test(train, test, "embedding" if embedding else "baseline")
    return model, scored, _with_sizes(metrics, train, test)


def train_enriched_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on company and external features together; the baseline's area on the same rows shows what they add."""
    folder = run_folder(spark, "train_enriched_model")
    train, test = _written_split(enriched_companies(spark, sf_dir), folder)
    model, scored, metrics = _fit_and_test(train, test, "enriched")
    _, _, baseline = _fit_and_test(train, test, "baseline")
    area = F.lit(baseline.first()["roc_auc"]).cast("double").alias("baseline_roc_auc")
    metrics = _with_sizes(metrics, train, test, area)
    _save_outputs(spark, folder, model, scored, metrics)
    return spark.read.json(folder + "/metrics").select(*metrics.columns)


def cross_validate(companies: DataFrame, models: list[str], folds: int = 5) -> DataFrame:
    """One row of test metrics per model and fold; ``companies`` carries its folds.

    No weights are kept, so the solver stops once further steps would not change a metric.
    """
    results = []
    for k in range(1, folds + 1):
        train, test = companies.where(F.col("fold") != k), companies.where(F.col("fold") == k)
        rows = test.count()
        for name in models:
            metrics = _fit_and_test(train, test, name, tol=1e-8)[2].first()
            results.append((name, k, rows, *[metrics[m] for m in METRIC_COLUMNS]))
    return companies.sparkSession.createDataFrame(
        results, "model string, fold int, test_rows bigint, " + ", ".join(f"{m} double" for m in METRIC_COLUMNS))


def cross_validate_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three models tested on five folds, the same ones for each, which are written with the companies."""
    companies = attach_vectors(enriched_companies(spark, sf_dir), read_table(spark, sf_dir, "text_vector"))
    return cross_validate(staged(stratified_folds(staged(companies, "cross_validate_models"), LABEL),
                                 "cross_validate_models_folds"), list(MODELS))


def _save_outputs(spark, folder, model, scored, metrics):
    save_model(model, spark, folder + "/model")
    cm = evaluate.confusion_matrix(scored)
    metrics.crossJoin(cm).write.mode("overwrite").json(folder + "/metrics")
    evaluate.classification_report(cm).write.mode("overwrite").json(folder + "/classification_report")
    write_csv(scored.select("row_id", "startup_name", "label", "failure_probability", "predicted_label"),
              folder + "/test_predictions_csv")
    write_csv(coefficient_ranking(model.to_frame(spark)), folder + "/coefficient_importance_csv")


def train_baseline_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split, fit on training rows only, evaluate on test rows; save model, metrics and predictions."""
    folder = run_folder(spark, "train_baseline_model")
    model, scored, metrics = _train(spark, sf_dir, False, folder)
    _save_outputs(spark, folder, model, scored, metrics)
    return spark.read.json(folder + "/metrics").select(*metrics.columns)


def train_embedding_model(spark: SparkSession, sf_dir: str, baseline_metrics: DataFrame | None = None) -> DataFrame:
    """As the baseline on operating, category and vector features, then compared with baseline metrics.

    The baseline metrics are the ones given, else those of the latest saved
    baseline training run in the shared folder; with neither, no comparison
    is written.
    """
    if baseline_metrics is None:
        previous = latest_run(spark, "train_baseline_model", "metrics/_SUCCESS")
        if previous is not None:
            baseline_metrics = spark.read.json(previous + "/metrics")
    folder = run_folder(spark, "train_embedding_model")
    model, scored, metrics = _train(spark, sf_dir, True, folder)
    _save_outputs(spark, folder, model, scored, metrics)
    spark.createDataFrame([(c,) for c in model.dropped], "column_name string").write.mode("overwrite") \
        .json(folder + "/dropped_features")
    if baseline_metrics is not None:
        evaluate.compare_metrics(metrics, baseline_metrics).write.mode("overwrite").json(folder + "/comparison")
    return spark.read.json(folder + "/metrics").select(*metrics.columns)


def model_save_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on all rows, save, load in a new session and score both ways."""
    folder = run_folder(spark, "model_save_load")
    mr = materialized_model_ready(spark, sf_dir, folder)
    model = fit_logistic(mr, baseline_preprocessor(mr), LABEL)
    save_model(model, spark, folder + "/model")
    fresh = spark.newSession()
    loaded = load_model(fresh, folder + "/model")
    before = score(mr.select(*mr.columns), model).select("row_id", F.col("failure_probability").alias("before"))
    after = score(fresh.read.parquet(folder + "/model_ready"), loaded).select(
        "row_id", F.col("failure_probability").alias("after"))
    return before.join(after, "row_id")


def test_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Baseline (risk_model) predictions of the test split, written as a headed CSV and read back."""
    from riskloom.plans.scoring_jobs import load_model as model_from_table

    folder = run_folder(spark, "test_predictions")
    mr = materialized_model_ready(spark, sf_dir, folder)
    split = split_rows(mr, LABEL)
    scored = score(split.where(F.col("split") == "test"), model_from_table(spark, sf_dir, "baseline"))
    out = scored.select("row_id", "startup_name", F.col(LABEL).alias("label"), "failure_probability",
                        "predicted_label")
    write_csv(out, folder + "/test_predictions_csv")
    from riskloom.sources.sinks import read_csv
    return read_csv(spark, folder + "/test_predictions_csv",
                    "row_id bigint, startup_name string, label int, failure_probability double, predicted_label int")


# ---------------------------------------------------------------- the same results in DuckDB SQL

_FUNDING_LIST = ", ".join(f"'{c}'" for c in FUNDING)
_LONG_FUNDING = f"""SELECT unnest([{_FUNDING_LIST}]) AS column_name, unnest([{", ".join(FUNDING)}]) AS x
FROM ({MODEL_READY_SQL})"""
_LONG_CATS = f"""SELECT unnest(['sector', 'stage', 'region', 'business_model']) AS column_name,
       unnest([sector, stage, region, business_model]) AS value FROM ({MODEL_READY_SQL})"""

IMPUTE_MEDIAN_SQL = f"""SELECT column_name, median(x) AS median FROM ({_LONG_FUNDING})
GROUP BY column_name HAVING count(x) > 0"""

IMPUTE_MODE_SQL = f"""
SELECT column_name, arg_min(value, (-rows, value)) AS mode, max(rows) AS rows
FROM (SELECT column_name, value, count(*) AS rows FROM ({_LONG_CATS}) WHERE value IS NOT NULL GROUP BY 1, 2)
GROUP BY column_name"""

STANDARDIZE_FEATURES_SQL = f"""
WITH l AS ({_LONG_FUNDING}), m AS (SELECT column_name, median(x) AS med FROM l GROUP BY 1 HAVING count(x) > 0)
SELECT column_name, avg(coalesce(x, med)) AS mean, stddev_pop(coalesce(x, med)) AS std_pop,
       CASE WHEN stddev_pop(coalesce(x, med)) > 0 THEN stddev_pop(coalesce(x, med)) ELSE 1.0 END AS scale
FROM l JOIN m USING (column_name) GROUP BY column_name"""

ONE_HOT_CATEGORIES_SQL = f"""
SELECT column_name, value AS category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT column_name, value FROM ({_LONG_CATS}) WHERE value IS NOT NULL)"""

CLASS_WEIGHTS_SQL = f"""
SELECT failed_within_24_months AS label, count(*) AS rows,
       sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM ({MODEL_READY_SQL}) GROUP BY 1"""

DROP_ALL_NULL_FEATURES_SQL = f"""
WITH l AS (SELECT unnest([{", ".join(repr(c) for c in dict.fromkeys(FUNDING + OPERATING))}]) AS column_name,
                  unnest([{", ".join(dict.fromkeys(FUNDING + OPERATING))}]) AS x FROM ({MODEL_READY_SQL})),
e AS (SELECT column_name FROM l GROUP BY 1 HAVING count(x) = 0),
uses AS (SELECT 'baseline' AS model_id, unnest([{_FUNDING_LIST}]) AS column_name
         UNION ALL SELECT 'embedding', unnest([{", ".join(repr(c) for c in OPERATING)}]))
SELECT model_id, column_name FROM uses JOIN e USING (column_name)"""
