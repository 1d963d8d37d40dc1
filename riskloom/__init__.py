"""riskloom: explainable company-failure risk scoring on Spark DataFrames.

The package turns raw company records into a labelled, deduplicated
model-ready table, profiles it, fits class-balanced logistic models, scores
whole tables (batch or stream) with risk bands, rule-based reasons and
per-feature attributions.  Every step is a DataFrame -> DataFrame function, so
steps compose with ``df.transform`` and Catalyst plans them as one job.
"""

__version__ = "0.1.0"
