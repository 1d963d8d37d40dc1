"""End-to-end jobs: each composes operators into one plan over the input tables."""
