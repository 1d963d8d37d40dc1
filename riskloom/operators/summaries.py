"""Column summaries per load that merge, so data health can be followed without reading old loads again.

A summary has exact counts, a HyperLogLog sketch of the distinct values and a KLL sketch of the numbers. All
of them can be added up over any loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# errors of about 0.8 % in distinct values and 0.3 % of the rows in the place of a median
DISTINCT_BITS = 14
MEDIAN_SIZE = 1000
SUMMARY = ("column_name string, first_loaded timestamp, row_count bigint, filled bigint, distinct_sketch binary, "
           "median_sketch binary, source_file string")


def summarise_loads(records: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """One summary per source_file and column; a text of 'unknown' counts as missing.

    All columns are summarised in one pass over the records.
    """
    aggregates = [F.count("*").alias("row_count"), F.min("loaded_at").alias("first_loaded")]
    for c in numbers + texts:
        value = F.col(c) if c in numbers else F.when(F.col(c) != "unknown", F.col(c))
        median = F.kll_sketch_agg_double(value, MEDIAN_SIZE) if c in numbers else F.lit(None).cast("binary")
        distinct = F.hll_sketch_agg(value if c in texts else (value + 0.0).cast("string"), DISTINCT_BITS)
        aggregates.append(F.struct(F.lit(c).alias("column_name"), F.count(value).alias("filled"),
                                   distinct.alias("distinct_sketch"), median.alias("median_sketch")).alias(f"_{c}"))
    loads = records.groupBy("source_file").agg(*aggregates)
    return loads.select("source_file", "row_count", "first_loaded", F.inline(F.array(*[f"_{c}" for c in numbers + texts])))


def store_summaries(records: DataFrame, path: str, numbers: list[str], texts: list[str]) -> None:
    """Add the summaries of the loads in ``records`` to those at ``path``, in place of earlier ones of the same loads.

    ``records`` holds only the new loads, whole; other loads are neither read nor changed.
    """
    columns = [field.split()[0] for field in SUMMARY.split(", ")]
    summarise_loads(records, numbers, texts).select(*columns).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path)


def _figures(suffix: str, distinct: str, median: str) -> list[Column]:
    # texts have no sketch of numbers, and an empty one has no median
    has_median = (F.col(f"filled{suffix}") > 0) & F.col(median).isNotNull()
    return [F.col(f"row_count{suffix}"), F.col(f"filled{suffix}"),
            F.coalesce(F.hll_sketch_estimate(distinct), F.lit(0)).cast("long").alias(f"distinct_values{suffix}"),
            F.when(has_median, F.kll_sketch_get_quantile_double(median, F.lit(0.5))).alias(f"median_value{suffix}")]


def load_history(summaries: DataFrame) -> DataFrame:
    """Each load's figures, and those of it and all earlier loads together, by the time a load began."""
    so_far = Window.partitionBy("column_name").orderBy("first_loaded", "source_file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select(
        "*", F.sum("row_count").over(so_far).alias("row_count_so_far"), F.sum("filled").over(so_far).alias("filled_so_far"),
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct_so_far"),
        F.when(F.max(F.col("median_sketch").isNotNull()).over(so_far),
               F.kll_merge_agg_double("median_sketch").over(so_far)).alias("median_so_far"))
    return merged.select("source_file", "column_name", *_figures("", "distinct_sketch", "median_sketch"),
                         *_figures("_so_far", "distinct_so_far", "median_so_far"))
