"""Tests of words for association with the outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.stats import two_sided_chance
from riskloom.session import staged

DOUBT = 0.01


def word_associations(texts: DataFrame, doubt: float = DOUBT) -> DataFrame:
    """Chi-square test of every word in texts (text, label 0 or 1), one row per word.

    A word is a run of letters and digits, lower-cased, and counts once per text. Null texts are left out. A word
    ``leaks`` when its p_value times the number of words, which corrects for testing all of them, is
    below ``doubt``.
    """
    known = texts.where("text is not null")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    counts = staged(known.select("label", F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("companies"), F.count_if(F.col("label") == 1).alias("failures")), "word-counts")
    whole = known.agg(F.count("*").cast("double").alias("n"), F.count_if(F.col("label") == 1).cast("double").alias("failed"))
    tested = counts.crossJoin(F.broadcast(whole)).crossJoin(F.broadcast(counts.agg(F.count("*").alias("tests"))))
    a, n, failed, companies = F.col("failures").cast("double"), F.col("n"), F.col("failed"), F.col("companies").cast("double")
    b, c = companies - a, failed - a
    d = n - failed - b
    chi_square = F.coalesce(F.try_divide(n * (a * d - b * c) * (a * d - b * c), companies * (n - companies) * failed * (n - failed)),
                            F.lit(0.0))
    return tested.select("word", "companies", "failures", (a / companies).alias("failure_rate"),
                         chi_square.alias("chi_square"), "tests").withColumn(
        "p_value", two_sided_chance(F.sqrt("chi_square"))).withColumn(
        "leaks", F.col("p_value") * F.col("tests") < doubt).drop("tests")
