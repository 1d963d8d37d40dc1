"""Sums over a document's terms of values that are worked out once for each distinct term.

A row per document and term would be many times the text. Instead a task gathers the terms
of many documents into blocks: each distinct term once, with the documents it is in. A block is
cut by the hash of the terms into buckets, and all parts of a bucket meet in one group,
which so has every occurrence of its terms. The most frequent term is there once per block,
not once per document, so no bucket grows hot.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import by_bytes, give_back_memory, tidy

BLOCK_TERMS = 1_500_000
POSTINGS = ("bucket int, terms array<binary>, ends array<int>, docs array<int>, times array<int>, "
            "doc_ids array<long>, tags array<int>, marks array<boolean>")
ARROW = pa.schema([("bucket", pa.int32()), ("terms", pa.list_(pa.binary())), ("ends", pa.list_(pa.int32())),
                   ("docs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
                   ("tags", pa.list_(pa.int32())), ("marks", pa.list_(pa.bool_()))])


def numbering() -> defaultdict:
    """A dictionary that gives each new key the next number."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _block_rows(numbers: dict[bytes, int], flat: array, lengths: list[int], keys: list[tuple], buckets: int
                ) -> Iterator[pa.RecordBatch]:
    """A block's terms and the documents they are in, one row per bucket."""
    terms = np.array(list(numbers), object)
    bucket = np.fromiter((crc32(t) % buckets for t in terms), np.int64, len(terms))
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(terms), np.int64)
    rank[order] = np.arange(len(terms))
    doc = np.repeat(np.arange(len(lengths)), lengths)
    pairs, times = np.unique(rank[np.frombuffer(flat, np.int32)] << 32 | doc, return_counts=True)
    term, doc = pairs >> 32, pairs & 0xFFFFFFFF
    terms, bucket = terms[order], bucket[order]
    doc_ids, tags, marks = (np.array(x, object) for x in zip(*keys))
    for b in np.unique(bucket):
        first, last = np.searchsorted(bucket, [b, b + 1])
        start, end = np.searchsorted(term, [first, last])
        own, docs = np.unique(doc[start:end], return_inverse=True)
        ends = np.searchsorted(term[start:end], np.arange(first, last), "right")
        row = {"bucket": int(b), "terms": terms[first:last], "ends": ends, "docs": docs, "times": times[start:end],
               "doc_ids": doc_ids[own], "tags": tags[own], "marks": marks[own]}
        yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in ARROW], schema=ARROW)


def _postings(split: Callable[[bytes], Iterable[bytes]], buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, flat, lengths, keys = numbering(), array("i"), [], []
        for batch in by_bytes(batches):
            for doc_id, tag, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
                before = len(flat)
                flat.extend(map(numbers.__getitem__, split(text)))
                lengths.append(len(flat) - before)
                keys.append((doc_id, tag, mark))
                if len(flat) >= BLOCK_TERMS:
                    yield from _block_rows(numbers, flat, lengths, keys, buckets)
                    numbers, flat, lengths, keys = numbering(), array("i"), [], []
        if len(flat):
            yield from _block_rows(numbers, flat, lengths, keys, buckets)

    return tidy(run)


def _sums(value_of: Callable[[list[bytes], np.ndarray], np.ndarray], names: list[str]):
    def run(table: pa.Table) -> pa.Table:
        numbers = numbering()
        parts = []
        for row in range(table.num_rows):
            of = {name: table.column(name)[row].values for name in table.column_names if name != "bucket"}
            term = np.fromiter(map(numbers.__getitem__, of["terms"].to_pylist()), np.int64)
            ends = of["ends"].to_numpy()
            parts.append((np.repeat(term, np.diff(ends, prepend=0)), of))
        marked = np.zeros(len(numbers))
        for term, of in parts:
            mark = of["marks"].to_numpy(zero_copy_only=False)[of["docs"].to_numpy()]
            marked += np.bincount(term[mark], of["times"].to_numpy()[mark], len(numbers))
        values = value_of(list(numbers), marked)
        found = []
        for term, of in parts:
            docs, times = of["docs"].to_numpy(), of["times"].to_numpy()
            sums = [np.bincount(docs, times * value[term], len(of["doc_ids"])) for value in values]
            found.append(pa.table([of["doc_ids"], of["tags"], *map(pa.array, sums)], ["doc_id", "tag", *names]))
        del parts, numbers, values
        give_back_memory()
        return pa.concat_tables(found)

    return run


def keyed(docs: DataFrame, *columns) -> DataFrame:
    """doc_id, a hash of the text (``tag``) that tells rows of one doc_id apart, ``columns`` and the text as
    bytes; a null text is empty, and a null doc_id becomes the smallest long."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.hash(text).alias("tag"), *columns, text.cast("binary").alias("text"))


def term_sums(docs: DataFrame, split: Callable[[bytes], Iterable[bytes]],
              value_of: Callable[[list[bytes], np.ndarray], np.ndarray], names: list[str]) -> DataFrame:
    """For each document the sums over its terms, repeats included, of one value per name.

    ``docs`` has the columns doc_id, tag, mark and text, as ``keyed`` gives them. ``value_of`` gets
    distinct terms and how often the documents with a true ``mark`` have each, and returns an
    array of values for each name. Returns (doc_id, tag, names...); rows that share
    doc_id and tag are summed together, which ``per_row`` undoes.
    """
    buckets = bucket_count(docs)
    schema = "doc_id long, tag int, " + ", ".join(f"{name} double" for name in names)
    blocks = docs.select("doc_id", "tag", "mark", "text").mapInArrow(_postings(split, buckets), POSTINGS)
    sums = blocks.groupBy("bucket").applyInArrow(_sums(value_of, names), schema)
    return sums.groupBy("doc_id", "tag").agg(*(F.sum(name).alias(name) for name in names))


def bucket_count(docs: DataFrame) -> int:
    """Two buckets for each shuffle partition, so that groups stay small and fill partitions evenly."""
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def per_row(rows: DataFrame, sums: DataFrame, names: list[str], *of_document) -> DataFrame:
    """One row per row of ``rows`` (doc_id, tag, ...): doc_id, its sums (0 without terms), and aggregates over
    equal rows in ``of_document``. Equal rows were summed together, so each gets its share."""
    each = rows.groupBy("doc_id", "tag").agg(F.count("*").cast("int").alias("copies"), *of_document)
    others = [c for c in each.columns if c not in ("doc_id", "tag", "copies")]
    joined = each.join(sums, ["doc_id", "tag"], "left").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return joined.select(F.nullif("doc_id", F.lit(-(1 << 63))).alias("doc_id"), *others,
                         *(F.coalesce(F.col(n) / F.col("copies"), F.lit(0.0)).alias(n) for n in names))
