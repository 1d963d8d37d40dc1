"""Raw company records -> the labelled, deduplicated model-ready table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import AS_OF_YEAR, LABEL, LABEL_SOURCES, MODEL_READY, PARSED_NUMERIC, TEXT
from riskloom.functions.region import backfilled_region
from riskloom.operators.conform import alias_sources, numeric_columns, string_columns
from riskloom.operators.dedupe import keep_first
from riskloom.operators.features import derived_columns, rendered_texts
from riskloom.operators.labels import label_expr, leaky_stage_flag, outcome_word_hits

log = logging.getLogger(__name__)

_DROP_AFTER_CONFORM = LABEL_SOURCES + [
    "market", "location", "first_funding_at", "last_funding_at", "source_file", "loaded_at",
]


def labelled_records(raw: DataFrame, key: str = "record_id") -> DataFrame:
    """Raw records with a 0/1 label and their cleaned name, before dedupe.

    The label is derived before its source columns are dropped.
    """
    strings = string_columns(raw.columns)
    return (
        raw.withColumn("_label", label_expr(raw))
        .where(F.col("_label").isin(0, 1))
        .withColumn("_name", strings["startup_name"])
        .withColumnRenamed(key, "row_id")
    )


def first_records(raw: DataFrame, columns: list[str], key: str = "record_id") -> DataFrame:
    """row_id, startup_name, label and raw ``columns`` of the records that make up the model-ready table."""
    labelled = labelled_records(raw, key).select("row_id", "_name", F.col("_label").cast("int").alias("label"), *columns)
    return keep_first(labelled, key="_name", order="row_id").withColumnRenamed("_name", "startup_name")


def stage_masked_flag(labelled: DataFrame) -> DataFrame:
    """A one-row frame: does any labelled record hold an outcome word as its stage."""
    stage_src = alias_sources(labelled.columns)["stage"]
    if stage_src is None:
        return labelled.sparkSession.range(1).select(F.lit(False).alias("_stage_masked"))
    return labelled.agg(F.coalesce(F.max(leaky_stage_flag(F.col(stage_src))), F.lit(False)).alias("_stage_masked"))


def model_ready(raw: DataFrame, key: str = "record_id", as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The 40-column model-ready table with row_id in front.

    One lazy plan: label, filter, keep the first record per cleaned name
    (partial min-aggregate, skew-safe), then parse, derive and render on the
    surviving rows only. The stage-leak decision is a one-row aggregate joined
    back by broadcast, so the whole table is decided at once.
    """
    labelled = labelled_records(raw, key)
    masked = stage_masked_flag(labelled)
    src = alias_sources(labelled.columns)
    needed = [src["sector"], src["region"], src["stage"], "business_model", *PARSED_NUMERIC.values(),
              "location", "first_funding_at", "last_funding_at", "_label"]
    carry = [c for c in dict.fromkeys(needed) if c and c in labelled.columns]
    firsts = keep_first(labelled.select("_name", "row_id", *carry), key="_name", order="row_id")

    cols = firsts.columns
    strings = string_columns(cols)
    numbers = numeric_columns(cols)
    loc = "location" if "location" in cols else None
    region_src = alias_sources(cols)["region"]
    region = backfilled_region(F.col(region_src) if region_src else F.lit(None).cast("string"),
                               F.col(loc) if loc else None)
    staged = firsts.crossJoin(F.broadcast(masked)).select(
        "row_id",
        F.col("_name").alias("startup_name"),
        strings["sector"].alias("sector"),
        F.when(F.col("_stage_masked"), F.lit(None).cast("string")).otherwise(strings["stage"]).alias("stage"),
        region.alias("region"),
        strings["business_model"].alias("business_model"),
        *[c.alias(n) for n, c in numbers.items()],
        *[F.col(c) for c in ["location", "first_funding_at", "last_funding_at"] if c in cols],
        F.col("_label").cast("int").alias(LABEL),
    )
    derived = staged.withColumns(derived_columns(staged.columns, as_of_year))
    texts = derived.withColumns(rendered_texts("location" in derived.columns))
    return texts.select("row_id", *MODEL_READY)


def prepare_companies(raw: DataFrame, output_path: str | None = None, key: str = "record_id",
                      as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Build the model-ready table, check it is not empty, write it and report.

    Writes (replacing any earlier table) when ``output_path`` is given and
    returns the written table read back, so later steps start from the file
    rather than recomputing the lineage.
    """
    table = model_ready(raw, key, as_of_year)
    if output_path is None:
        return table
    table.write.mode("overwrite").parquet(output_path)
    written = raw.sparkSession.read.parquet(output_path)
    stats = written.agg(F.count(F.lit(1)).alias("_rows"), *outcome_word_hits(TEXT)).first()
    if stats["_rows"] == 0:
        raise ValueError("no labelled row remains after label filtering")
    labelled = labelled_records(raw, key).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    log.info("model-ready rows: %d, removed as duplicates: %d", stats["_rows"], labelled - stats["_rows"])
    for c in TEXT:
        log.info("text leakage audit %s: rows_hit=%d potential_leak=%s", c, stats[c], stats[c] > 0)
    return written


def drop_leaky_columns(df: DataFrame) -> DataFrame:
    """Drop the label sources and the raw columns replaced by derived ones, once the label exists."""
    return df.drop(*[c for c in _DROP_AFTER_CONFORM if c in df.columns])
