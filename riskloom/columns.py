"""Column presets of the company-failure case.

Operators take column lists as parameters; these are the defaults.
"""

from __future__ import annotations

LABEL = "failed_within_24_months"
KEY = "row_id"
NAME = "startup_name"

# Raw header aliases, first present wins: canonical name -> candidate columns.
ALIASES = {
    "startup_name": ["startup_name", "name", "company_name"],
    "sector": ["sector", "category_code", "market"],
    "region": ["region", "state", "state_code"],
    "stage": ["stage", "funding_round_code"],
}

CATEGORICAL = ["sector", "stage", "region", "business_model"]
STRING_COLUMNS = ["startup_name"] + CATEGORICAL
TEXT = ["description", "founder_bios", "recent_update"]

# The 26 numbers parsed from raw text, in model-ready order; the value is the
# raw column it is read from (raw flags use lower case).
PARSED_NUMERIC = {
    "founded_year": "founded_year",
    "team_size": "team_size",
    "founder_count": "founder_count",
    "founder_experience_years": "founder_experience_years",
    "has_technical_founder": "has_technical_founder",
    "funding_total_usd": "funding_total_usd",
    "monthly_burn_usd": "monthly_burn_usd",
    "runway_months": "runway_months",
    "revenue_growth_pct": "revenue_growth_pct",
    "customer_growth_pct": "customer_growth_pct",
    "churn_pct": "churn_pct",
    "burn_multiple": "burn_multiple",
    "annual_revenue_run_rate": "annual_revenue_run_rate",
    "funding_rounds": "funding_rounds",
    "milestones": "milestones",
    "relationships": "relationships",
    "avg_participants": "avg_participants",
    "has_vc": "has_vc",
    "has_angel": "has_angel",
    "has_roundA": "has_rounda",
    "has_roundB": "has_roundb",
    "has_roundC": "has_roundc",
    "has_roundD": "has_roundd",
    "is_top500": "is_top500",
    "latitude": "latitude",
    "longitude": "longitude",
}

DERIVED_NUMERIC = [
    "company_age_years",
    "funding_per_round_usd",
    "milestones_per_year",
    "years_to_first_funding",
    "years_to_last_funding",
]

# The 40 model-ready columns, in order (row_id is added in front).
MODEL_READY = (
    STRING_COLUMNS
    + list(PARSED_NUMERIC)[:17]
    + DERIVED_NUMERIC
    + list(PARSED_NUMERIC)[17:]
    + TEXT
    + [LABEL]
)
NUMERIC = [c for c in MODEL_READY if c in PARSED_NUMERIC or c in DERIVED_NUMERIC]

# Feature sets of the two models.
FUNDING = [
    "funding_total_usd", "funding_rounds", "milestones", "relationships", "avg_participants",
    "funding_per_round_usd", "has_vc", "has_angel", "has_roundA", "has_roundB", "has_roundC",
    "has_roundD", "is_top500", "latitude", "longitude",
]
OPERATING = [
    "founded_year", "team_size", "founder_count", "founder_experience_years",
    "has_technical_founder", "funding_total_usd", "monthly_burn_usd", "runway_months",
    "revenue_growth_pct", "customer_growth_pct", "churn_pct", "burn_multiple",
    "annual_revenue_run_rate",
]
# Operating columns that merges of external sources tend to leave empty.
WATCHLIST = [
    "team_size", "founder_count", "founder_experience_years", "has_technical_founder",
    "monthly_burn_usd", "runway_months", "revenue_growth_pct", "customer_growth_pct",
    "churn_pct", "burn_multiple", "annual_revenue_run_rate",
]
PREVIEW = ["row_id"] + STRING_COLUMNS + list(PARSED_NUMERIC)[:8] + TEXT

# Raw columns that reveal the outcome; they are dropped once the label exists.
LABEL_SOURCES = ["status", "outcome", "company_status", "operating_status", "is_closed", "closed"]

# Raw table layout: record_id and loaded_at typed, everything else text.
RAW_TEXT_COLUMNS = [
    "source_file", "name", "category_code", "market", "state_code", "location",
    "funding_round_code", "business_model", "founded_year", "funding_total_usd",
    "funding_rounds", "milestones", "relationships", "avg_participants", "has_vc", "has_angel",
    "has_rounda", "has_roundb", "has_roundc", "has_roundd", "is_top500", "latitude", "longitude",
    "first_funding_at", "last_funding_at", "team_size", "founder_count",
    "founder_experience_years", "has_technical_founder", "monthly_burn_usd", "runway_months",
    "revenue_growth_pct", "customer_growth_pct", "churn_pct", "burn_multiple",
    "annual_revenue_run_rate", "status", "is_closed", "description",
]
RAW_COLUMNS = ["record_id", "source_file", "loaded_at"] + RAW_TEXT_COLUMNS[1:]

AS_OF_YEAR = 2026
