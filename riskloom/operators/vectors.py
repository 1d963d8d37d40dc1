"""Text-vector operators: attach, expand, collect, normalise, fill and describe."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EMB = re.compile(r"^emb_(\d+)$")


def vectors_of(text_vector: DataFrame, encoder: str = "enc-text-v1") -> DataFrame:
    """One vector per record for one encoder (record_id, vector).

    Rows equal in (record_id, encoder) are copies, so any one serves; the
    dedupe shuffles on record_id, which a following join on the same key reuses.
    """
    return (text_vector.where(F.col("encoder") == encoder).select("record_id", "vector")
            .dropDuplicates(["record_id"]))


def attach_vectors(df: DataFrame, text_vector: DataFrame, encoder: str = "enc-text-v1",
                   key: str = "row_id", out: str = "vector") -> DataFrame:
    """Left-join each row's vector by key = record_id; rows without one get null."""
    vec = vectors_of(text_vector, encoder).withColumnRenamed("record_id", key).withColumnRenamed("vector", out)
    return df.join(vec, key, "left")


def l2_normalize(c) -> Column:
    """Vector divided by its Euclidean norm; null elements stay null and count as 0.

    A zero vector stays zero and a null vector stays null.
    """
    v = F.col(c) if isinstance(c, str) else c
    sq = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double") * x, F.lit(0.0)))

    def scaled(norm: Column) -> Column:
        return F.when(norm > 0, F.transform(v, lambda x: (x / norm).cast("float"))).otherwise(v)

    # bound as a lambda's variable, the norm is computed once a vector and not once an element
    return F.get(F.transform(F.array(F.sqrt(sq)), scaled), F.lit(0))


def fill_vector(c, width: int, value: float = 0.0) -> Column:
    """Null elements become ``value``; a null vector becomes ``width`` copies of it."""
    v = F.col(c) if isinstance(c, str) else c
    filled = F.transform(v, lambda x: F.coalesce(x, F.lit(value).cast("float")))
    return F.coalesce(filled, F.array_repeat(F.lit(value).cast("float"), width))


def expand(df: DataFrame, c: str, width: int, prefix: str = "emb_") -> DataFrame:
    """One float column per element: emb_0 .. emb_{width-1}; a null vector gives nulls."""
    cols = [F.try_element_at(F.col(c), F.lit(i + 1)).cast("float").alias(f"{prefix}{i}") for i in range(width)]
    return df.select(*[x for x in df.columns if x != c], *cols)


def embedding_columns(columns: list[str], prefix: str = "emb_") -> list[str]:
    """Columns named <prefix><integer>, in numeric order (emb_2 before emb_10)."""
    pat = re.compile("^" + re.escape(prefix) + r"(\d+)$")
    found = sorted((int(m.group(1)), c) for c in columns if (m := pat.match(c)))
    if not found:
        raise ValueError(f"no {prefix}<i> columns found")
    return [c for _, c in found]


def collect(df: DataFrame, prefix: str = "emb_", out: str = "embedding") -> DataFrame:
    """Gather the wide element columns back into one array column, nulls kept in place."""
    cols = embedding_columns(df.columns, prefix)
    rest = [c for c in df.columns if c not in cols]
    return df.select(*rest, F.array(*[F.col(c).cast("float") for c in cols]).alias(out))


def manifest(text_vector: DataFrame, text_columns: list[str]) -> DataFrame:
    """Per encoder: rows, records, width, null and zero vectors and null elements."""
    v = F.col("vector")
    nonnull_elems = F.filter(v, lambda x: x.isNotNull())
    is_zero = F.forall(nonnull_elems, lambda x: x == 0)
    return text_vector.groupBy("encoder").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.max(F.size(v)).cast("int").alias("width"),
        F.count_if(v.isNull()).alias("null_vectors"),
        F.count_if(v.isNotNull() & is_zero).alias("zero_vectors"),
        F.coalesce(F.sum(F.when(v.isNotNull(), F.size(v) - F.size(nonnull_elems))), F.lit(0)).cast("long")
        .alias("null_elements"),
    ).withColumn("text_columns", F.array(*[F.lit(t) for t in text_columns]))
