"""Failure labels from status text or a closed flag, and the leakage checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import LABEL, LABEL_SOURCES
from riskloom.functions.text import parse_number, strip

# Status words meaning failure (1) and survival (0), after strip and lower-case.
FAILURE_WORDS = ["closed", "failed", "shutdown", "shut down", "dead", "inactive", "bankrupt"]
SURVIVAL_WORDS = ["operating", "active", "acquired", "ipo", "public", "running", "live"]
# Stage values that reveal the outcome.
LEAKY_STAGES = ["acquired", "closed", "failed", "ipo", "operating"]
# Outcome words searched for in text columns, case ignored.
OUTCOME_WORDS = ["acquired", "closed", "failed", "bankrupt", "ipo", "shutdown"]
FLAG_SOURCES = {"is_closed", "closed"}


def status_label(c) -> Column:
    s = F.lower(strip(c))
    return F.when(s.isin(*FAILURE_WORDS), F.lit(1)).when(s.isin(*SURVIVAL_WORDS), F.lit(0)).cast("int")


def flag_label(c) -> Column:
    x = parse_number(c)
    return F.when(x == 1, F.lit(1)).when(x == 0, F.lit(0)).cast("int")


def label_source(df: DataFrame) -> str:
    """The column the label comes from.

    An existing label column with any value wins for the whole table (one
    small probe); otherwise the first present of the status-like columns.
    """
    if LABEL in df.columns and not df.where(F.col(LABEL).isNotNull()).isEmpty():
        return LABEL
    for c in LABEL_SOURCES:
        if c in df.columns:
            return c
    raise ValueError(f"no label source: need one of {[LABEL] + LABEL_SOURCES}")


def label_expr(df: DataFrame) -> Column:
    src = label_source(df)
    if src == LABEL:
        return flag_label(F.col(LABEL))
    if src in FLAG_SOURCES:
        return flag_label(F.col(src))
    return status_label(F.col(src))


def derive_labels(raw: DataFrame, key: str = "record_id") -> DataFrame:
    return raw.select(F.col(key).alias("row_id"), label_expr(raw).alias("label"))


def label_balance(labels: DataFrame) -> DataFrame:
    """Rows per label value, null included (one partial aggregate)."""
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def leaky_stage_flag(stage) -> Column:
    return F.lower(strip(stage)).isin(*LEAKY_STAGES)


def stage_leak_summary(labelled: DataFrame, stage_col: str = "funding_round_code") -> DataFrame:
    """One row: leaky_rows among labelled records and whether stage must be masked."""
    if stage_col not in labelled.columns:
        return labelled.sparkSession.createDataFrame([(0, False)], "leaky_rows bigint, stage_masked boolean")
    return labelled.agg(F.count_if(leaky_stage_flag(F.col(stage_col))).alias("leaky_rows")).select(
        "leaky_rows", (F.col("leaky_rows") > 0).alias("stage_masked")
    )


def outcome_word_hits(columns: list[str]) -> list[Column]:
    pattern = "(?i)(" + "|".join(OUTCOME_WORDS) + ")"
    return [F.count_if(F.coalesce(F.col(c).rlike(pattern), F.lit(False))).alias(c) for c in columns]


def audit_text_leakage(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: rows containing an outcome word, and whether any do. Reports only."""
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return (
        df.agg(*outcome_word_hits(columns))
        .selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, rows_hit)")
        .withColumn("potential_leak", F.col("rows_hit") > 0)
    )


