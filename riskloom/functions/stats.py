"""Probabilities of the normal distribution, which Spark has no function for."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def two_sided_chance(z: pd.Series) -> pd.Series:
    """The chance that a standard normal variable is at least as far from 0 as ``z``; null stays null.

    The square of such a variable has a chi-square distribution with one degree of freedom.
    """
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")
