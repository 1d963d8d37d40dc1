"""Steps of the corpus pipeline: each takes a table of documents and returns one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import language_id, line_dedup, mixing, pieces, simhash
from riskloom.session import staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Leave out documents without a letter, and those that fit none of the languages that ``lang`` names.

    Learns the languages from the documents themselves, and sets ``lang`` to the one each text is in, which
    ``mix_sources`` goes by. If ``lang`` names none, all documents with letters stay.
    """
    model = language_id.train(docs)
    return language_id.in_known_languages(docs.select(*COLUMNS), model)


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut passages that earlier documents have; documents of which nothing is left go."""
    cut = line_dedup.drop_repeated_passages(docs, keep=("lang", "source"))
    cut = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep one row of each SimHash group, that with the smallest doc_id, and rows that have no doc_id.

    Where rows with one doc_id differ, a hash of the text chooses.
    """
    docs = docs.select(*COLUMNS).withColumn("tag", F.xxhash64("text"))
    each = simhash.fingerprints(docs.where("doc_id is not null"), keep=("tag",))
    groups = simhash.grouped(staged(each, "simhash"))
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "tag")).alias("first")).select("first.*")
    kept = docs.join(first, ["doc_id", "tag"], "left_semi").dropDuplicates(["doc_id", "tag"])
    return kept.unionByName(docs.where("doc_id is null")).select(*COLUMNS)


def mix_sources(docs: DataFrame) -> DataFrame:
    """Repeat and leave out documents so that the sources come to their targets in every language."""
    return mixing.mixed_documents(docs.select(*COLUMNS), within=F.col("lang"))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_documents(docs, pieces.PieceTransducer.load(model_file))
