"""Ranked search for a set of items in documents that have no index.

The terms of all items form one Aho-Corasick automaton, each with a blank at both ends so that it
matches whole words only. Every task runs the texts of its documents through it, which counts the
terms of all items in one pass. A first scan counts the documents that hold each term; a second
one scores, and each task keeps the best documents of each item alone.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import by_bytes

ITEM_BYTES = 16 << 20
PAIRS = 1 << 20
NO_ID = (1 << 63) - 1
# a term is a run of ASCII letters, digits and anything beyond ASCII; only A-Z change their case
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(PLAIN).split()


class TermScanner:
    """An automaton that counts given terms in whole texts."""

    def __init__(self, terms: list[bytes]):
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        self.size = len(terms)

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many terms each text has, and for the given terms in it: text, term and times, in order of text."""
        joined = b" ".join([b"", *texts, b""]).translate(PLAIN)
        ends = np.cumsum([len(t) + 1 for t in texts])
        blank = np.frombuffer(joined, np.uint8) == 32
        # a term starts where a blank is followed by none
        starts = np.append(0, np.cumsum(blank[:-1] & ~blank[1:]))
        found = np.fromiter(chain.from_iterable(self.automaton.iter(joined.decode("latin-1"))), np.int64).reshape(-1, 2)
        pairs, times = np.unique(np.searchsorted(ends, found[:, 0]) * self.size + found[:, 1], return_counts=True)
        return np.diff(starts[ends], prepend=0), pairs // self.size, pairs % self.size, times


class Best:
    """The best documents of each item so far: highest score first, then smallest id."""

    def __init__(self, items: int, keep: int):
        self.items, self.keep = items, keep
        self.rows = np.zeros((3, 0), np.int64)
        self.least = np.ones(items, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        rows = np.concatenate([self.rows, [item, score, doc_id]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.keep]
        last = rows[:, place == self.keep - 1]
        self.least[last[0]] = last[1]


def _holders(terms: list[bytes]):
    """Rows of (term, documents, terms): documents that hold a term; for the term null, how many have any and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, held, documents, total = TermScanner(terms), np.zeros(len(terms), np.int64), 0, 0
        for batch in by_bytes(batches):
            sizes, _, term, _ = scanner.count(batch.column("text").to_pylist())
            held += np.bincount(term, minlength=len(terms))
            documents, total = documents + np.count_nonzero(sizes), total + sizes.sum()
        present = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*present.tolist(), None], pa.int32()), pa.array([*held[present], documents], pa.int64()),
             pa.array([*[0] * len(present), total], pa.int64())], ["term", "documents", "terms"])

    return run


def _best(terms: list[bytes], uses: list[dict[int, int]], weights: np.ndarray, documents: int, total: int, keep: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, best = TermScanner(terms), Best(len(uses), keep)
        users = defaultdict(list)
        for item, counts in enumerate(uses):
            for term, times in counts.items():
                users[term].append((item, times))
        per_term = np.array([len(users[t]) for t in range(len(terms))])
        first = np.cumsum(per_term) - per_term
        user, repeats = np.array([pair for t in range(len(terms)) for pair in users[t]], np.int64).reshape(-1, 2).T
        for batch in by_bytes(batches):
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            sizes, doc, term, times = scanner.count(batch.column("text").to_pylist())
            length = np.array([25 + 75 * int(n) * documents // total for n in sizes], np.int64)
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            # as many documents at a time as keep the scores of all items small
            ends = np.cumsum(np.bincount(doc, per_term[term], len(doc_ids)) + len(uses))
            cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + PAIRS, PAIRS), "right"))
            for start, end in zip(cuts, cuts[1:]):
                a, b = np.searchsorted(doc, [start, end])
                each = per_term[term[a:b]]
                use = np.repeat(first[term[a:b]] - (np.cumsum(each) - each), each) + np.arange(each.sum())
                scores = np.zeros((end - start) * len(uses), np.int64)
                np.add.at(scores, np.repeat(doc[a:b] - start, each) * len(uses) + user[use],
                          np.repeat(value[a:b], each) * repeats[use])
                scores = scores.reshape(end - start, len(uses))
                row, item = np.nonzero(scores >= best.least)
                best.add(item, scores[row, item], doc_ids[start:end][row])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.rows], ["item", "score", "doc_id"])

    return run


def _search(docs: DataFrame, items: list[str], keep: int) -> DataFrame:
    """The best documents of each item (its place in ``items``), some from each task."""
    texts = [terms_of(item) for item in items]
    terms = sorted(set(chain.from_iterable(texts)))
    number = {term: place for place, term in enumerate(terms)}
    counted = docs.mapInArrow(_holders(terms), "term int, documents long, terms long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    held = {r["term"]: r["documents"] for r in counted}
    documents, total = held.get(None, 0), max((r["terms"] for r in counted), default=0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(terms))], np.int64)
    uses = [Counter(map(number.__getitem__, text)) for text in texts]
    return docs.mapInArrow(_best(terms, uses, weights, documents, max(total, 1), keep),
                           "item long, score long, doc_id long")


def rank_documents(docs: DataFrame, items: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` best documents of each item: item_id, rank from 1, doc_id and score.

    Only scores above 0 count; equal ones go by ascending doc_id, rows without a doc_id last. Null texts have no
    terms. Texts of items that share an item_id are taken together, equal ones once; a null item_id is an item like
    any other. Items without a match, and all items if there are no documents, have no row. Other columns are
    ignored.

    Items are searched for in blocks of about 16 MB of text, each with two scans of the documents, so the automaton
    that every task holds is bounded however many items there are; a longer item makes a block of its own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    items = items.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)],
                                          f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            found.append(_search(docs, [r["text"] for r in rows], keep).join(F.broadcast(names), "item"))
    if not found:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= keep).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
