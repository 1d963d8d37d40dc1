"""Text-vector jobs: normalise, expand, fill, describe, combine texts and encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import TEXT
from riskloom.functions.text import join_texts
from riskloom.operators import vectors as vx
from riskloom.operators.encoder import WordEncoder
from riskloom.plans.company_jobs import MODEL_READY_SQL, model_ready_table
from riskloom.session import run_folder
from riskloom.sources.tables import read_table

WIDTH = 32


def _vectors(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "text_vector")


def l2_normalize_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _vectors(spark, sf_dir).select("record_id", "encoder", vx.l2_normalize("vector").alias("vector"))


def expand_embedding(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = model_ready_table(spark, sf_dir).select("row_id")
    return vx.expand(vx.attach_vectors(mr, _vectors(spark, sf_dir)), "vector", WIDTH)


def embedding_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return vx.manifest(_vectors(spark, sf_dir), TEXT)


def impute_constant_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    v1 = vx.vectors_of(_vectors(spark, sf_dir))
    return v1.select("record_id", vx.fill_vector("vector", WIDTH).alias("vector"))


def combine_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    mr = model_ready_table(spark, sf_dir)
    return mr.select("row_id", join_texts(TEXT, collapse=True).alias("combined_text"))


def embed_company_texts(spark: SparkSession, sf_dir: str, encoder: str = "enc-word-v1") -> DataFrame:
    """Encode every company's combined text; write vectors and a manifest; return the vectors."""
    encoder = WordEncoder.from_table(read_table(spark, sf_dir, "text_encoder"), encoder)
    texts = combine_text(spark, sf_dir)
    encoded = encoder.encode(texts, "combined_text", "row_id").select(
        F.col("row_id").alias("record_id"), F.lit(encoder.name).alias("encoder"),
        F.current_timestamp().alias("embedded_at"), "vector")
    folder = run_folder(spark, "embed_company_texts")
    encoded.write.mode("overwrite").parquet(folder + "/text_vector")
    written = spark.read.parquet(folder + "/text_vector")
    vx.manifest(written, TEXT).coalesce(1).write.mode("overwrite").json(folder + "/manifest")
    return written


# ---------------------------------------------------------------- the same results in DuckDB SQL

L2_NORMALIZE_VECTORS_SQL = """
WITH t AS (SELECT DISTINCT record_id, encoder, vector FROM text_vector),
n AS (SELECT *, sqrt(list_sum(list_transform(vector, lambda x: coalesce(CAST(x AS DOUBLE) * x, 0)))) AS norm FROM t)
SELECT record_id, encoder,
       CASE WHEN norm > 0 THEN list_transform(vector, lambda x: CAST(x / norm AS FLOAT)) ELSE vector END AS vector
FROM n"""

EXPAND_EMBEDDING_SQL = f"""
SELECT mr.row_id, {", ".join(f"tv.vector[{i + 1}] AS emb_{i}" for i in range(WIDTH))}
FROM ({MODEL_READY_SQL}) mr
LEFT JOIN (SELECT DISTINCT record_id, vector FROM text_vector WHERE encoder = 'enc-text-v1') tv
  ON tv.record_id = mr.row_id"""

EMBEDDING_MANIFEST_SQL = """
SELECT encoder, count(*) AS rows, count(DISTINCT record_id) AS records, CAST(max(len(vector)) AS INTEGER) AS width,
       count(*) FILTER (WHERE vector IS NULL) AS null_vectors,
       count(*) FILTER (WHERE vector IS NOT NULL AND list_bool_and(list_transform(
           list_filter(vector, lambda x: x IS NOT NULL), lambda x: x = 0)) IS NOT FALSE) AS zero_vectors,
       coalesce(sum(len(vector) - len(list_filter(vector, lambda x: x IS NOT NULL))), 0) AS null_elements,
       ['description', 'founder_bios', 'recent_update'] AS text_columns
FROM text_vector GROUP BY encoder"""

IMPUTE_CONSTANT_VECTORS_SQL = f"""
SELECT record_id, coalesce(list_transform(vector, lambda x: coalesce(x, CAST(0 AS FLOAT))),
                           [CAST(0 AS FLOAT) for i in range({WIDTH})]) AS vector
FROM (SELECT DISTINCT record_id, vector FROM text_vector WHERE encoder = 'enc-text-v1')"""

_WS = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' '"

COMBINE_TEXT_SQL = f"""
SELECT row_id, trim(regexp_replace(concat_ws(' ', coalesce(description, ''), coalesce(founder_bios, ''),
       coalesce(recent_update, '')),
       '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+',
       ' ', 'g'), ' ') AS combined_text
FROM ({MODEL_READY_SQL})"""
