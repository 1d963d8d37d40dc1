"""Column profiles of a table: filled counts, missing rates and all-null columns in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import CATEGORICAL, LABEL, NAME, NUMERIC, TEXT


def column_kind(name: str) -> str:
    if name == NAME:
        return "id"
    if name in CATEGORICAL:
        return "categorical"
    if name in TEXT:
        return "text"
    if name == LABEL:
        return "label"
    return "numeric"


def profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, kind, non_null, rows) per column, from one aggregate pass."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in columns])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(column_kind(c)).alias("kind"),
                               F.col(c).cast("long").alias("non_null")) for c in columns])
    return row.select(F.inline(items), F.col("_rows").alias("rows"))


def require_label(df: DataFrame, label: str = LABEL) -> None:
    if label not in df.columns:
        raise ValueError(f"label column {label} is missing")


def health_report(df: DataFrame) -> DataFrame:
    """Per column except row_id: kind, non_null, missing_rate and all_null."""
    require_label(df)
    cols = [c for c in df.columns if c != "row_id"]
    p = profile(df, cols)
    return p.select("column_name", "kind", "non_null",
                    F.coalesce(F.try_divide((F.col("rows") - F.col("non_null")).cast("double"), F.col("rows")),
                               F.lit(0.0)).alias("missing_rate"),
                    (F.col("non_null") == 0).alias("all_null"))


def numeric_profile(df: DataFrame) -> DataFrame:
    return profile(df, [c for c in NUMERIC if c in df.columns])
