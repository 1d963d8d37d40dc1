"""Derived numbers, region backfill and rendered text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.columns import AS_OF_YEAR
from riskloom.functions.text import integer_text, parse_date, safe_ratio, strip


def company_age(founded_year: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """A fixed as-of year minus the founding year (never the clock); may be negative."""
    return F.lit(float(as_of_year)) - founded_year


def years_to(date_text: Column | None, founded_year: Column) -> Column:
    """Calendar year of a date string minus the founding year; null for a bad or absent date."""
    if date_text is None:
        return F.lit(None).cast("double")
    return F.year(parse_date(date_text)).cast("double") - founded_year


def derived_columns(columns: list[str], as_of_year: int = AS_OF_YEAR) -> dict[str, Column]:
    """The five derived numbers, from parsed founded_year, funding and milestones
    and the raw first_funding_at / last_funding_at strings (when present)."""
    founded = F.col("founded_year")
    age = company_age(founded, as_of_year)
    first = F.col("first_funding_at") if "first_funding_at" in columns else None
    last = F.col("last_funding_at") if "last_funding_at" in columns else None
    return {
        "company_age_years": age,
        "funding_per_round_usd": safe_ratio(F.col("funding_total_usd"), F.col("funding_rounds")),
        "milestones_per_year": safe_ratio(F.col("milestones"), age),
        "years_to_first_funding": years_to(first, founded),
        "years_to_last_funding": years_to(last, founded),
    }


def rendered_texts(has_location: bool) -> dict[str, Column]:
    """Template texts over non-outcome fields; raw free text is discarded.

    Expects startup_name, sector, region, relationships, milestones,
    funding_rounds, founded_year, funding_total_usd, company_age_years and,
    when ``has_location``, the raw location.
    """
    if has_location:
        loc = strip(F.col("location"))
        place = F.when(loc.isNotNull() & (loc != ""), loc).otherwise(F.col("region"))
    else:
        place = F.lit("unknown")
    return {
        "description": F.concat(
            F.lit("Startup "), F.col("startup_name"), F.lit(" operates in "), F.col("sector"),
            F.lit(" and is based in "), place, F.lit("."),
        ),
        "founder_bios": F.concat(
            F.lit("The company has "), integer_text(F.col("relationships")),
            F.lit(" relationships, "), integer_text(F.col("milestones")),
            F.lit(" milestones, and "), integer_text(F.col("funding_rounds")),
            F.lit(" funding rounds."),
        ),
        "recent_update": F.concat(
            F.lit("Founded in "), integer_text(F.col("founded_year")),
            F.lit(", with total funding of "), integer_text(F.col("funding_total_usd")),
            F.lit(" USD and company age of "), integer_text(F.col("company_age_years")),
            F.lit(" years."),
        ),
    }
