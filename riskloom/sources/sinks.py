"""Writers and their read-back readers for CSV and JSON-lines outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# On read, an unquoted empty field is reported as this marker and so becomes
# null, while a quoted empty field ("") stays an empty string.
NULL_SENTINEL = "\u0000null\u0000"


def write_json_lines(df: DataFrame, path: str) -> None:
    """UTF-8 JSON lines, one object per row, null fields written as null; replaces ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV; quotes doubled, fields with separators quoted, null as an empty field.

    Doubles are written with enough digits to read back exactly.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", False)
     .option("nullValue", "").option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("nullValue", NULL_SENTINEL).option("emptyValue", "").csv(path))
