"""Map raw columns to canonical names and clean them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import ALIASES, CATEGORICAL, PARSED_NUMERIC
from riskloom.functions.text import clean_label, parse_number


def alias_sources(columns: list[str]) -> dict[str, str | None]:
    """For each canonical column, the first present source column (or None).

    The choice is per column, from the schema: an alias is used only when the
    canonical column itself is absent, never as a per-row fallback.
    """
    present = set(columns)
    return {canon: next((c for c in cands if c in present), None) for canon, cands in ALIASES.items()}


def alias_columns(raw: DataFrame, key: str = "record_id") -> DataFrame:
    """row_id plus startup_name, sector, region, stage copied unchanged from their chosen source."""
    src = alias_sources(raw.columns)
    return raw.select(
        F.col(key).alias("row_id"),
        *[(F.col(src[c]) if src[c] else F.lit(None).cast("string")).alias(c)
          for c in ["startup_name", "sector", "region", "stage"]],
    )


def string_columns(columns: list[str]) -> dict[str, object]:
    """Cleaned name and categories: stripped, null or empty as 'unknown', case kept."""
    src = alias_sources(columns)
    src["business_model"] = "business_model" if "business_model" in columns else None
    out = {}
    for canon in ["startup_name"] + CATEGORICAL:
        s = src.get(canon)
        out[canon] = clean_label(F.col(s)) if s else F.lit("unknown")
    return out


def numeric_columns(columns: list[str]) -> dict[str, object]:
    """The 26 parsed numbers; an absent raw column gives null."""
    present = set(columns)
    return {
        name: (parse_number(raw) if raw in present else F.lit(None).cast("double"))
        for name, raw in PARSED_NUMERIC.items()
    }


def conform_companies(raw: DataFrame, key: str = "record_id", keep: list[str] = ()) -> DataFrame:
    """One row per raw record: row_id, five cleaned strings and 26 parsed numbers.

    ``keep`` names raw columns passed through unchanged (when present).
    """
    strings = string_columns(raw.columns)
    numbers = numeric_columns(raw.columns)
    return raw.select(
        F.col(key).alias("row_id"),
        *[c.alias(n) for n, c in strings.items()],
        *[c.alias(n) for n, c in numbers.items()],
        *[F.col(c) for c in keep if c in raw.columns],
    )
