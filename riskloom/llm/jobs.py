"""Jobs over the tables of a folder: each takes the session and the folder, and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (language_id, language_model, lexical_search, line_dedup, mixing, neighbours, pieces,
                          quality_rules, simhash, token_counts, token_files, weighted_sampling)
from riskloom.session import run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash group of every document."""
    return simhash.near_duplicates(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mix = mixing.mix_to_targets(_documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return line_dedup.drop_repeated_passages(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _documents(spark, folder).withColumn("held_out", fold(4) == 2)
    model = language_id.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted-sampling fingerprint of every document and of an edited copy."""
    return weighted_sampling.fingerprint_documents(_documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    transducer = pieces.PieceTransducer.load(tokenizer_file("piece_bpe_32k.model"))
    return pieces.encode_documents(_documents(spark, folder), transducer)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four of five folds."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = quality_rules.score_quality(_documents(spark, folder), labels, learn_from=fold(5) != 0)
    return found.select("doc_id", (~F.col("learned_from")).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level tokens of every document."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), limit=512)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from four of five folds."""
    return language_model.score_documents(_documents(spark, folder), learn_from=fold(5) != 1)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to packed files, and say what the files hold of each."""
    path = run_folder(spark, "token-files") + "/ids"
    token_files.write_ids(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    return token_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
