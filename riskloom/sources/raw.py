"""Readers for raw inputs whose layout is not fixed: company CSV files and request records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.text import strip
from riskloom.sources.headers import normalize_columns

# Text that spreadsheet and pandas-style CSV exports use for a missing value.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


ROW_BITS = 33  # of a row-order key, for the rows of one file block


def read_raw_csv(spark: SparkSession, path: str, missing_tokens: list[str] = MISSING_TOKENS,
                 multi_line: bool = False) -> DataFrame:
    """Read headed CSV files as text columns with normalised, collision-checked names.

    Every column stays a string (numbers are parsed later, with a strict rule);
    cells equal to a missing-value token become null. ``multi_line`` allows
    quoted line breaks but reads each file in one task.
    """
    df = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
          .option("multiLine", multi_line).csv(path))
    df = normalize_columns(df)
    tokens = F.array(*[F.lit(t) for t in missing_tokens])
    return df.select(*[F.when(F.array_contains(tokens, F.col(c)), F.lit(None).cast("string"))
                       .otherwise(F.col(c)).alias(c) for c in df.columns])


def with_row_order(df: DataFrame, name: str = "record_id") -> DataFrame:
    """Add a unique row-order key to rows read from files: ordered by file path, then position within the file.

    Spark reads the blocks of the files in any order, so the blocks are numbered by path and
    start, and rows count up within their block. There is one row per block to number.
    """
    scanned = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_seq"))
    blocks = scanned.groupBy("_file", "_start").agg(F.min("_seq").alias("_first")).withColumn(
        "_block", F.row_number().over(Window.orderBy("_file", "_start")) - 1)
    place = F.shiftleft(F.col("_block").cast("long"), ROW_BITS) + F.col("_seq") - F.col("_first")
    return scanned.join(blocks, ["_file", "_start"]).select(*df.columns, place.alias(name))


def read_request_lines(spark: SparkSession, path: str, sent_at=None, channel: str = "file") -> DataFrame:
    """Scoring requests stored as JSON lines (one object per line) in the request-log layout.

    Each line becomes a payload; request ids follow file order. Lines that are
    not JSON objects are kept and later quarantined by the parser.
    """
    lines = spark.read.text(path).where(strip(F.col("value")) != "")
    return lines.select(F.monotonically_increasing_id().alias("request_id"),
                        (sent_at if sent_at is not None else F.current_timestamp()).alias("sent_at"),
                        F.lit(channel).alias("channel"), F.col("value").alias("payload"))
