"""Incremental, restartable ingest of raw company CSV files with a fixed schema.

New files in a folder are picked up by a Structured Streaming file source:
its checkpoint records which files were read, so a restart (or a second run
over the same folder) never loads a file twice. Each micro-batch checks every
file's header line (normalised names must be the expected columns, and two
headers normalising to one name are an error), then splits the records into
well-formed ones, appended to the raw table, and malformed ones (wrong field
count), written to a quarantine with their file and line. The batch writes
are keyed by batch id, so a replayed batch rewrites the same output instead
of adding rows. Files are read whole (multi-line quoted fields), one task
per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.columns import RAW_COLUMNS
from riskloom.sources.headers import check_collisions, normalize_header
from riskloom.sources.sinks import NULL_SENTINEL

CORRUPT = "_corrupt_record"
FILES_PER_BATCH = 1000  # paces a backlog; every file is loaded, over as many batches as it takes


def raw_schema() -> str:
    typed = {"record_id": "bigint", "loaded_at": "timestamp"}
    return ", ".join(f"{c} {typed.get(c, 'string')}" for c in RAW_COLUMNS)


def csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    reader = (spark.readStream.schema(raw_schema() + f", {CORRUPT} string")
              .option("header", False).option("multiLine", True).option("escape", '"')
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("nullValue", NULL_SENTINEL).option("emptyValue", "").option("enforceSchema", True)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    return reader.option("recursiveFileLookup", True).csv(folder).withColumn("_file", F.col("_metadata.file_path"))


def _line_breaks():
    """Line breaks inside a record: those in its fields, or in the raw text of a malformed one."""
    raw = F.regexp_replace(CORRUPT, r"[\r\n]+$", "")
    fields = F.concat(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RAW_COLUMNS])
    return F.regexp_count(F.coalesce(raw, fields), F.lit(r"\r\n|\r|\n"))


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, quarantine, headers) of one micro-batch.

    One task reads a file from start to end, so the scan-order id (taken when the
    batch is read) gives its records' order. ``line`` is the physical line on which a
    record starts, the header being line 1: fields with line breaks count with all
    their lines. Blank lines, which the reader skips, don't count.
    """
    above = Window.partitionBy("_file").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    numbered = batch.withColumn("_lines", _line_breaks() + 1).withColumn(
        "line", F.coalesce(F.sum("_lines").over(above), F.lit(0)) + 1)
    body = numbered.where(F.col("line") > 1)
    good = body.where(F.col(CORRUPT).isNull()).select(*RAW_COLUMNS)
    bad = body.where(F.col(CORRUPT).isNotNull()).select(
        F.col("_file").alias("file"), "line", F.col(CORRUPT).alias("raw_line"))
    headers = numbered.where(F.col("line") == 1).select(
        F.col("_file").alias("file"), F.coalesce(F.col(CORRUPT), F.lit("")).alias("header"))
    return good, bad, headers


def check_headers(headers: DataFrame, expected: list[str] = RAW_COLUMNS) -> None:
    """Every file's header normalises to the expected columns, in order; else the load fails."""
    for row in headers.collect():
        names = [h.strip().strip('"') for h in row["header"].rstrip("\r\n").split(",")]
        norm = [normalize_header(h) for h in names]
        check_collisions(list(zip(names, norm)))
        if norm != expected:
            raise ValueError(f"{row['file']}: header {names} does not match the raw table columns")


def start_ingest(spark: SparkSession, folder: str, table: str, quarantine: str, manifest: str, checkpoint: str,
                 max_files_per_trigger: int = FILES_PER_BATCH):
    """Start (available-now) ingest of new files; returns the streaming query."""
    stream = csv_stream(spark, folder, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_seq", F.monotonically_increasing_id()).persist()
        good, bad, headers = split_batch(batch)
        check_headers(headers)
        part = f"batch_id={batch_id}"
        good.write.mode("overwrite").parquet(f"{table}/{part}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/{part}")
        batch.groupBy(F.col("_file").alias("file")).agg(F.count(F.lit(1)).alias("records")) \
            .write.mode("overwrite").parquet(f"{manifest}/{part}")
        batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(write_batch).start())


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(raw_schema() + ", batch_id bigint").parquet(table).select(*RAW_COLUMNS)
