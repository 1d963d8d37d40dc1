"""String, number and date cleaning as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: every character for which Python's
# str.isspace() is true (ASCII controls, U+001C-U+001F, U+0085, no-break space,
# the U+2000 block, line/paragraph separators and the ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex character class.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# A decimal or scientific numeral: 2500000, 2500000.0, 2.500e+06, -83.0, .5
NUMERAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space (Unicode, see WHITESPACE) at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def collapse_ws(c) -> Column:
    """Turn every run of white space into one space and strip the ends."""
    return strip(F.regexp_replace(_col(c), WS_CLASS + "+", " "))


def clean_label(c, missing: str = "unknown") -> Column:
    """Stripped text; null or empty becomes ``missing``. Case is kept."""
    return F.coalesce(F.nullif(strip(c), F.lit("")), F.lit(missing))


def parse_number(c) -> Column:
    """Stripped text read as a decimal or scientific numeral, else null.

    Blank, 'NaN', '1e', '1,200,000', 'yes' and other junk give null; the
    numeral check runs before the cast so that Spark's lenient cast ('1d',
    'NaN', 'Infinity') never applies.
    """
    s = strip(_col(c).cast("string"))
    return F.when(s.rlike(NUMERAL), s.try_cast("double"))


def parse_date(c) -> Column:
    """Stripped text as a date written yyyy-MM-dd or M/d/yyyy, else null."""
    s = strip(c)
    return (
        F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(US_DATE), F.try_to_date(s, "M/d/yyyy"))
    )


def integer_text(c) -> Column:
    """A number truncated toward zero written as a plain integer; null is 'unknown'."""
    v = _col(c)
    small = F.abs(v) < F.lit(9.0e18)
    return (
        F.when(v.isNull(), F.lit("unknown"))
        .when(F.isnan(v), F.lit("nan"))
        .when(small, v.cast("long").cast("string"))
        .when(v == float("inf"), F.lit("inf"))
        .when(v == float("-inf"), F.lit("-inf"))
        .otherwise(F.format_string("%.0f", v))
    )


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator when the denominator is > 0, else null."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, F.try_divide(n, d))


def join_texts(columns, collapse: bool = True) -> Column:
    """Join text columns with one space, null as ''.

    ``collapse`` also turns inner white-space runs into one space; without it
    only the ends are stripped, so a missing middle field leaves two spaces.
    """
    joined = F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("")) for c in columns])
    return collapse_ws(joined) if collapse else strip(joined)


def join_present_texts(columns) -> Column:
    """Join the non-null text columns with one space, then strip the ends."""
    return strip(F.concat_ws(" ", *[_col(c) for c in columns]))
