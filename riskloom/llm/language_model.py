"""Language-model scores of documents with a weighted backoff automaton.

A text is a sequence of lower-case words and an end. The automaton has a state for every word
of the corpus; the end of a text doubles as the start of the next. A state has an arc for each word
that follows it anywhere in the corpus, weighted by its discounted probability, and a failure arc,
weighted by the probability left over, to the root. The root has an arc for every word of the
corpus, and a failure arc to an automaton over the bytes of a word, which spells out words never
seen. All counts are taken over the whole corpus.

States and arcs grow with the corpus and don't fit on one machine. The root's weights are
therefore summed per document where the counts of a word meet (``term_sums``). What a state changes
about them depends on two words, so each pair of words gets its weight by joins, and the weights are
summed per document where they meet the pair's occurrences (``pair_sums``). Pairs go by 64-bit hashes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.mixing import word_count
from riskloom.llm.terms import BLOCK_TERMS, bucket_count, keyed, numbering, per_row, term_sums
from riskloom.session import staged

END = b"\n"
COUNTS = pa.schema([("bucket", pa.int32()), ("terms", pa.list_(pa.binary())), ("times", pa.list_(pa.int64()))])
STEPS = pa.schema([("bucket", pa.int32()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32())),
                   ("docs", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("tags", pa.list_(pa.int32()))])


def tokens(text: bytes) -> Iterator[bytes]:
    return chain(text.lower().split(), (END,))


def discount(once: float, twice: float) -> float:
    """What to take off every count for events not seen: the usual estimate from how many were seen once and twice."""
    return min(0.98, max(0.1, (once + 1) / (once + 2 * twice + 1)))


@dataclass
class Spelling:
    """Automaton over the bytes of a word: a state is the last two bytes, with failure arcs to the last one.

    ``codes`` are the byte triples that occur, ``known`` the log probability of their last byte.
    """

    codes: np.ndarray
    known: np.ndarray
    failure: np.ndarray
    shorter: np.ndarray

    @classmethod
    def fit(cls, codes: np.ndarray, times: np.ndarray) -> Spelling:
        order = np.argsort(codes)
        codes, times = codes[order].astype(np.int64), times[order].astype(float)
        one = np.bincount(codes & 0xFF, times, 256) + 1.0
        one /= one.sum()
        pairs = np.bincount(codes & 0xFFFF, times, 1 << 16).reshape(256, 256)
        kinds = (pairs > 0).sum(1, keepdims=True) + 1
        two = ((pairs + kinds * one) / (pairs.sum(1, keepdims=True) + kinds)).ravel()
        total = np.bincount(codes >> 8, times, 1 << 16)
        kinds = np.bincount(codes >> 8, minlength=1 << 16) + 1
        left = kinds / (total + kinds)
        known = times / (total + kinds)[codes >> 8] + left[codes >> 8] * two[codes & 0xFFFF]
        return cls(codes, np.log10(known), np.log10(left), np.log10(two))

    def scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word's bytes and its end."""
        codes, word = byte_triples(words)
        if not len(codes):
            return np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.codes, codes), max(0, len(self.codes) - 1))
        failed = self.failure[codes >> 8] + self.shorter[codes & 0xFFFF]
        weights = np.where(self.codes[at] == codes, self.known[at], failed) if len(self.codes) else failed
        return np.bincount(word, weights, len(words))


def byte_triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the steps through each word, from two ends before it to one after it, and the word's index."""
    data = np.frombuffer(b"".join(b"\n\n" + w + b"\n" for w in words), np.uint8).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(w) + 3 for w in words])
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = word[2:] == word[:-2]
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[inside], word[2:][inside]


def _word_counts(buckets: int):
    from zlib import crc32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            words = np.array(list(numbers), object)
            times = np.bincount(np.frombuffer(flat, np.int32), minlength=len(words))
            bucket = np.fromiter((crc32(w) % buckets for w in words), np.int64, len(words))
            for b in np.unique(bucket):
                own = bucket == b
                row = [[int(b)], [words[own]], [times[own]]]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, COUNTS)], schema=COUNTS)

        numbers, flat = numbering(), array("i")
        for batch in batches:
            for text in batch.column(0).to_pylist():
                flat.extend(map(numbers.__getitem__, tokens(text)))
                if len(flat) >= BLOCK_TERMS:
                    yield from flush()
                    numbers, flat = numbering(), array("i")
        if len(flat):
            yield from flush()

    return run


def _vocabulary(table: pa.Table) -> pa.Table:
    """Byte triples of all words, and how many words there are (code -1), were seen once (-2) and twice (-3)."""
    numbers = numbering()
    parts = [(np.fromiter(map(numbers.__getitem__, terms), np.int64), times)
             for terms, times in zip(table.column("terms").to_pylist(), table.column("times").to_pylist())]
    counts = sum(np.bincount(term, times, len(numbers)) for term, times in parts)
    codes, times = np.unique(byte_triples([w for w in numbers if w != END])[0], return_counts=True)
    return pa.table({"code": pa.array(np.r_[codes, -1, -2, -3].astype(np.int64)),
                     "times": pa.array(np.r_[times, len(numbers), (counts == 1).sum(), (counts == 2).sum()].astype(np.int64))})


@dataclass
class Steps:
    """The steps through a block of texts, from each token to the next.

    ``before`` and ``word`` have the hashes of each distinct pair of words, ``pair`` and ``doc`` each
    step's pair and text, ``keys`` the texts' doc_id, tag and mark.
    """

    before: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    doc: np.ndarray
    keys: tuple[np.ndarray, ...]

    @classmethod
    def build(cls, numbers: dict[bytes, int], flat: array, lengths: list[int], keys: list[tuple]) -> Steps:
        hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers)).view(np.int64)
        now = np.frombuffer(flat, np.int32).astype(np.int64)
        before = np.r_[numbers[END], now[:-1]]  # a text's end is the start of the next
        codes, pair = np.unique(before * len(hashes) + now, return_inverse=True)
        return cls(hashes[codes // len(hashes)], hashes[codes % len(hashes)], pair,
                   np.repeat(np.arange(len(lengths)), lengths), tuple(map(np.array, zip(*keys))))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[Steps]:
    numbers, flat, lengths, keys = numbering(), array("i"), [], []
    for batch in batches:
        for doc_id, tag, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
            before = len(flat)
            flat.extend(map(numbers.__getitem__, tokens(text)))
            lengths.append(len(flat) - before)
            keys.append((doc_id, tag, mark))
            if len(flat) >= BLOCK_TERMS:
                yield Steps.build(numbers, flat, lengths, keys)
                numbers, flat, lengths, keys = numbering(), array("i"), [], []
    if len(flat):
        yield Steps.build(numbers, flat, lengths, keys)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words of all texts, and how often the texts with a true mark have each."""
    for steps in _steps(batches):
        times = np.bincount(steps.pair, steps.keys[2][steps.doc], len(steps.word)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (steps.before, steps.word, times)], ["before", "word", "times"])


def _pair_steps(buckets: int):
    """A block's pairs, one row per bucket: each pair's hash and number of steps, and the text of every step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for steps in _steps(batches):
            before = steps.before.view(np.uint64)
            pairs = (before << np.uint64(21) | before >> np.uint64(43)).view(np.int64) ^ steps.word
            order = np.argsort(pairs % buckets, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            pairs, bucket = pairs[order], (pairs % buckets)[order]
            times = np.bincount(rank[steps.pair], minlength=len(pairs))
            doc, ends = steps.doc[np.argsort(rank[steps.pair], kind="stable")], np.r_[0, np.cumsum(times)]
            for b in np.unique(bucket):
                first, last = np.searchsorted(bucket, [b, b + 1])
                own, docs = np.unique(doc[ends[first]:ends[last]], return_inverse=True)
                row = [b, pairs[first:last], times[first:last], docs, steps.keys[0][own], steps.keys[1][own]]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, STEPS)], schema=STEPS)

    return run


def _weighted_steps(blocks: pa.Table, weights: pa.Table) -> pa.Table:
    pairs, weight = weights.column("pair").to_numpy(), weights.column("weight").to_numpy()
    order = np.argsort(pairs)
    pairs, weight = pairs[order], weight[order]
    found = []
    for row in range(blocks.num_rows):
        of = {name: blocks.column(name)[row].values for name in STEPS.names[1:]}
        each = np.repeat(weight[np.searchsorted(pairs, of["pairs"].to_numpy())], of["times"].to_numpy())
        sums = np.bincount(of["docs"].to_numpy(), each, len(of["doc_ids"]))
        found.append(pa.table([of["doc_ids"], of["tags"], pa.array(sums)], ["doc_id", "tag", "context"]))
    return pa.concat_tables(found)


def pair_weights(pairs: DataFrame, total: int, word_discount: float, pair_discount: float) -> DataFrame:
    """(before, word, weight): what the state of the word before adds to the root's weight of a word.

    ``pairs`` has each pair once, with its count in ``times``. A pair that was never counted
    (0 times) gets the weight of the state's failure arc, or 0 if there is no such state.
    """
    root = pairs.groupBy("word").agg(F.sum("times").alias("n")).where("n > 0").select(
        "word", ((F.col("n") - word_discount) / max(1, total)).alias("root"))
    pairs = pairs.join(root, "word", "left")
    states = pairs.where("times > 0").groupBy("before").agg(
        F.sum("times").alias("n"), F.count("*").alias("kinds"), F.sum("root").alias("taken"))
    left, rest = pair_discount * F.col("kinds") / F.col("n"), 1 - F.col("taken")
    failure = F.log10(F.greatest(left, F.lit(1e-9)) / F.greatest(rest, F.lit(1e-9)))
    states = states.select("before", "n", failure.alias("failure"))
    own = F.log10((F.col("times") - pair_discount) / F.col("n") / F.col("root"))
    weight = F.when(F.col("times") > 0, own).otherwise(F.coalesce("failure", F.lit(0.0)))
    return pairs.join(states, "before", "left").select("before", "word", weight.alias("weight"))


def pair_sums(rows: DataFrame, total: int, word_discount: float) -> DataFrame:
    """(doc_id, tag, context): the sum of the pairs' weights over each text; rows that share both are summed together."""
    pairs = rows.mapInArrow(_pair_counts, "before long, word long, times long")
    pairs = staged(pairs.groupBy("before", "word").agg(F.sum("times").alias("times")), "word-pairs")
    seen = pairs.agg(F.count_if(F.col("times") == 1).alias("once"), F.count_if(F.col("times") == 2).alias("twice")).first()
    weights = pair_weights(pairs, total, word_discount, discount(**seen.asDict()))
    turned = F.shiftleft("before", 21).bitwiseOR(F.shiftrightunsigned("before", 43))
    weights = weights.select(turned.bitwiseXOR(F.col("word")).alias("pair"), "weight")
    buckets = bucket_count(rows)
    weights = weights.withColumn("bucket", F.pmod("pair", F.lit(buckets)).cast("int"))
    blocks = rows.mapInArrow(_pair_steps(buckets), "bucket int, pairs array<long>, times array<int>, docs array<int>, "
                                                   "doc_ids array<long>, tags array<int>")
    sums = blocks.groupBy("bucket").cogroup(weights.groupBy("bucket")).applyInArrow(
        _weighted_steps, "doc_id long, tag int, context double")
    return sums.groupBy("doc_id", "tag").agg(F.sum("context").alias("context"))


def score_documents(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every whole text with a model of the texts for which ``learn_from`` holds.

    Returns one row per row of ``docs``: doc_id, held_out, n_tokens, n_known (tokens that the
    learned texts have), train_tokens, base_score (log10 probability under add-half word
    frequencies) and score (log10 probability under the automaton). Null texts count as empty and
    consist of their end. With nothing to learn from, words are spelled with equal bytes.
    """
    rows = keyed(docs, F.coalesce(learn_from, F.lit(False)).alias("mark"))
    learned = rows.where("mark").select("text")
    total = int(learned.agg(F.coalesce(F.sum(word_count(F.col("text").cast("string")) + 1), F.lit(0))).first()[0])
    blocks = learned.mapInArrow(_word_counts(bucket_count(docs)), "bucket int, terms array<binary>, times array<long>")
    found = blocks.groupBy("bucket").applyInArrow(_vocabulary, "code long, times long")
    found = found.groupBy("code").agg(F.sum("times").alias("times")).toArrow().to_pandas()
    kinds, once, twice = (int(found.times[found.code == code].sum()) for code in (-1, -2, -3))
    word_discount = discount(once, twice)
    triples = found[found.code >= 0]
    spelling = Spelling.fit(triples.code.to_numpy(), triples.times.to_numpy())

    def root_weights(terms: list[bytes], counts: np.ndarray) -> np.ndarray:
        base = np.log10((counts + 0.5) / (total + 0.5 * (kinds + 1)))
        root = np.log10(np.maximum(counts - word_discount, 0.01) / max(1, total))
        new = np.flatnonzero(counts == 0)
        unseen = np.log10(word_discount * kinds / total) if total else 0.0
        root[new] = unseen + spelling.scores([terms[i] for i in new])
        return np.stack([base, counts > 0, root, np.ones(len(terms))])

    names = ["base_score", "n_known", "root", "n_tokens"]
    sums = term_sums(rows, tokens, root_weights, names).join(pair_sums(rows, total, word_discount), ["doc_id", "tag"])
    scored = per_row(rows, sums, [*names, "context"], F.max("mark").alias("mark"))
    return scored.select("doc_id", (~F.col("mark")).alias("held_out"), F.round("n_tokens").cast("long").alias("n_tokens"),
                         F.round("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", (F.col("root") + F.col("context")).alias("score"))
