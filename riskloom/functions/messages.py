"""Sentences for the codes of risk factors, positive signals and recommended actions.

``MESSAGES`` maps a kind to its codes' sentences. Jobs take another catalogue of the
same shape, for other wording or another language.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MESSAGES = {
    "risk": {
        "no_funding": "The company has not reported any funding.",
        "low_funding": "The company has raised less than $500,000 in total.",
        "no_rounds": "The company has not closed a funding round.",
        "no_milestones": "The company has not reported any milestone.",
        "slow_milestones": "In three years or more, the company reached fewer than one milestone every two years.",
        "small_network": "The company has fewer than 3 known business relationships.",
        "few_participants": "On average, fewer than 1.5 investors took part in each funding round.",
        "late_first_funding": "The first funding came more than 3 years after the company was founded.",
        "old_and_stalled": "The company is at least 8 years old and has reached one milestone at most.",
        "no_vc": "No venture capital firm has invested in the company.",
        "thin_pre_seed": "The company is at the pre-seed stage with less than $250,000 raised.",
        "stage_ahead": "The company is at series A or B with fewer than 2 milestones reached.",
        "thin_biotech": "The company works in biotech with less than $1,000,000 raised.",
        "idle_fast_sector": "The company is in a fast-moving software, web or mobile market without any milestone.",
        "balanced": "None of the warning signs we check for applies to the company.",
    },
    "signal": {
        "large_funding": "The company has raised $10,000,000 or more.",
        "many_rounds": "The company has closed at least 3 funding rounds.",
        "many_milestones": "The company has reached at least 4 milestones.",
        "fast_milestones": "The company reaches at least one milestone a year.",
        "large_network": "The company has 10 or more known business relationships.",
        "many_participants": "On average, 3 or more investors took part in each funding round.",
        "quick_first_funding": "The first funding came within a year of the company's founding.",
        "vc_backed": "A venture capital firm has invested in the company.",
        "angel_backed": "An angel investor has put money into the company.",
        "round_a": "The company has closed a series A round.",
        "round_b": "The company has closed a series B round.",
        "late_rounds": "The company has closed a series C or series D round.",
        "top_500": "The company is on the list of the top 500 startups.",
    },
    "action": {
        "raise_funding": "Secure a first investment to give the company time to grow.",
        "hit_milestones": "Set a first milestone that customers or investors can see, and reach it.",
        "review_strategy": "Review the strategy: after 8 years or more, the company has one milestone at most.",
        "keep_improving": "Keep up the present course and go on improving the product and the finances.",
    },
}


def message(kind: str, code: Column, catalogue: Mapping[str, Mapping[str, str]] = MESSAGES) -> Column:
    """The sentence for a code; a code without one stops the job."""
    sentences = F.create_map(*[F.lit(x) for pair in catalogue[kind].items() for x in pair])
    missing = F.raise_error(F.concat(F.lit(f"no sentence for the {kind} code "), code))
    return F.coalesce(F.try_element_at(sentences, code), missing.cast("string"))
