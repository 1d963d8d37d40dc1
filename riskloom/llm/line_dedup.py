"""Removal of passages that a document repeats from an earlier one.

A passage is a block of adjoining lines with a least number of words. Comparing documents
pair by pair would grow with the square of a line's frequency, and comparing each with a few others
would miss what it shares with the rest. Instead every document is covered with the shortest
passages that start or end at each of its lines. Where such a passage starts or ends depends on its
own lines only, so a block that two documents share is covered with the same ones in both, and
it is enough to know the earliest document that holds each. The work grows with the number of lines.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.batches import by_bytes, tidy
from riskloom.session import staged

MIN_WORDS = 25


def text_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """A text's lines without outer white space, and the positions of those that aren't blank."""
    lines = [line.strip() for line in text.split(b"\n")]
    return lines, [i for i, line in enumerate(lines) if line]


def shortest_passages(words: list[int], min_words: int) -> set[tuple[int, int]]:
    """(start, end) of the shortest blocks of ``min_words`` words from each line on and up to each line.

    ``words`` has each line's number of words, at least 1. Any block with so many words is the union of those in it.
    """
    least, sums = max(1, min_words), [0, *accumulate(words)]
    starting = {(i, bisect_left(sums, before + least)) for i, before in enumerate(sums)}
    ending = {(bisect_right(sums, after - least) - 1, i) for i, after in enumerate(sums)}
    return {(start, end) for start, end in starting | ending if start >= 0 and end < len(sums)}


def passage_hashes(lines: list[bytes], words: list[int], min_words: int) -> dict[tuple[int, int], int]:
    """Hash of the lines of each of the shortest passages."""
    hashes = np.array([xxh64_intdigest(line) for line in lines], np.uint64).tobytes()
    return {(start, end): xxh64_intdigest(hashes[8 * start:8 * end]) - (1 << 63)
            for start, end in shortest_passages(words, min_words)}


def _passage_rows(min_words: int):
    """One row for each different passage of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found = []
            for text in batch.column("text").to_pylist():
                lines, filled = text_lines(text)
                lines = [lines[i] for i in filled]
                found.append(list(set(passage_hashes(lines, [len(line.split()) for line in lines], min_words).values())))
            row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            hashes = pa.array([h for f in found for h in f], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("tag").take(row), hashes],
                                             ["doc_id", "tag", "hash"])

    return tidy(run)


def without_repeats(text: Column, matches: Column, min_words: int) -> Column:
    """Struct of a text (binary) without the passages that earlier documents have, and what was cut.

    ``matches`` holds the ``hash`` of each such passage and the earliest document with it (``first``).
    """

    @F.pandas_udf("text string, removed_lines int, removed_words long, repeats_of array<long>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = [_cut_text(t, m, min_words) for t, m in zip(texts, found)]
            yield pd.DataFrame(rows, columns=["text", "removed_lines", "removed_words", "repeats_of"])

    return cut(text, matches)


def _cut_text(text: bytes | None, matches, min_words: int) -> tuple[str | None, int, int, list[int]]:
    if text is None or matches is None:
        return text if text is None else text.decode(), 0, 0, []
    lines, filled = text_lines(text)
    words = [len(lines[i].split()) for i in filled]
    first = {m["hash"]: int(m["first"]) for m in matches}
    passages = passage_hashes([lines[i] for i in filled], words, min_words)
    common = {i for (start, end), h in passages.items() if h in first for i in range(start, end)}
    drop = {filled[i] for i in common}
    text = b"\n".join(line for i, line in enumerate(text.split(b"\n")) if i not in drop)
    return text.decode(), len(drop), sum(words[i] for i in common), sorted(set(first.values()))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut from each document the blocks of lines that a document with a smaller doc_id already has.

    A block is cut if it has at least ``min_words`` words, so that headings and short
    notices stay, and then wherever and however often the document has it; blank lines
    don't count. Returns one row per row of ``docs``: doc_id, the columns named in
    ``keep``, text without the blocks, removed_lines, removed_words and repeats_of (ids of
    the first documents that have them or parts of them). The first document to hold a
    passage keeps it, with all copies. Null texts stay null; rows without a doc_id have no
    place in the order and stay as they are, and rows that share a doc_id are not compared
    with each other.
    """
    kept = F.struct(*keep) if keep else F.lit(None)
    texts = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("tag"), F.col("text").cast("binary"),
                        kept.alias("kept"))
    passages = texts.where("doc_id is not null and text is not null").select("doc_id", "tag", "text")
    passages = staged(passages.mapInArrow(_passage_rows(min_words), "doc_id long, tag int, hash long"), "passages")
    first = passages.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("latest"))
    matches = passages.join(first.where("latest > first").select("hash", "first"), "hash").where("doc_id > first")
    # repeated rows of one document give equal matches, which a set holds once
    matches = matches.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("hash", "first")).alias("matches"))
    rows = texts.join(matches, ["doc_id", "tag"], "left")
    rows = rows.withColumn("cut", without_repeats(F.col("text"), F.col("matches"), min_words))
    return rows.select("doc_id", *(F.col("kept")[name].alias(name) for name in keep), "cut.*")
