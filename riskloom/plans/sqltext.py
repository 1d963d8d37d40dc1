"""Small builders of DuckDB SQL text, used to state what queries return.

The DuckDB statement of each query is a plain constant beside its job; these
helpers only spell the repeated cleaning expressions once.
"""

from __future__ import annotations

from riskloom.functions.region import REGION_STATES
from riskloom.functions.text import WHITESPACE

WS_CHARS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
WS_RE2 = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
NUMERAL_RE2 = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS_CHARS})"


def clean_label(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN coalesce({s}, '') = '' THEN 'unknown' ELSE {s} END)"


def number(expr: str) -> str:
    s = strip(f"CAST({expr} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({s}, '{NUMERAL_RE2}') THEN TRY_CAST({s} AS DOUBLE) END)"


def date(expr: str) -> str:
    s = strip(expr)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({s}, '%m/%d/%Y') END)")


def integer_text(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL THEN 'unknown' ELSE CAST(CAST(trunc({expr}) AS HUGEINT) AS VARCHAR) END)"


def region_from_location(expr: str) -> str:
    x = f"lower({strip(expr)})"
    token = (f"(CASE WHEN contains({x}, ',') THEN {strip(f'string_split({x}, {chr(39)},{chr(39)})[-1]')} "
             f"ELSE regexp_extract({x}, '[^{WS_RE2[1:-1]}]+$') END)")
    arms = " ".join(
        f"WHEN {token} IN ({', '.join(repr(c) for c in codes.split())}) THEN '{region}'"
        for region, codes in REGION_STATES.items()
    )
    return f"(CASE WHEN coalesce({x}, '') IN ('', 'unknown') THEN 'unknown' {arms} ELSE {x} END)"
