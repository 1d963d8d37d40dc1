"""Header normalisation for raw CSV files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import strip


def normalize_header(name: str) -> str:
    """Strip, lower-case, runs outside [a-z0-9] to '_', trim '_' (for driver-side schemas)."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def normalized_header(c) -> Column:
    """The same rule as a column expression."""
    x = F.regexp_replace(F.lower(strip(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(x, "^_+|_+$", "")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; two columns with one name are an error."""
    names = [normalize_header(c) for c in df.columns]
    check_collisions(list(zip(df.columns, names)))
    return df.toDF(*names)


def check_collisions(pairs: list[tuple[str, str]]) -> None:
    seen: dict[str, str] = {}
    for raw, norm in pairs:
        if norm in seen and seen[norm] != raw:
            raise ValueError(f"headers {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw


def normalize_header_table(headers: DataFrame, column: str = "header") -> DataFrame:
    """(header, normalized) per distinct header."""
    return headers.select(column).distinct().select(column, normalized_header(F.col(column)).alias("normalized"))


def assert_unique_per_file(headers: DataFrame, file_col: str, column: str = "header") -> None:
    """Fail when two different headers of one file normalise to the same name."""
    clash = (headers.select(file_col, column, normalized_header(F.col(column)).alias("n")).distinct()
             .groupBy(file_col, "n").agg(F.count(F.lit(1)).alias("k"), F.collect_set(column).alias("hs"))
             .where(F.col("k") > 1).limit(1).collect())
    if clash:
        r = clash[0]
        raise ValueError(f"headers {sorted(r['hs'])} of {r[file_col]} both normalise to {r['n']!r}")
