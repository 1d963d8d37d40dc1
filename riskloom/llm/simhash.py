"""SimHash near-duplicate groups, found through Golay-code fuzzy keys.

A text's fingerprint has 64 bits. It is cut into three segments; if two
fingerprints differ in at most three bits, at least two of their segments differ
in at most one bit each. The binary Golay code puts every 23-bit word within
three bits of exactly one of its 4,096 codewords, so a segment is looked up under
the codeword nearest to it, and searched for under all codewords within four bits
(one or six of them): a word one bit away is always among those. The keys of two
segments together select few fingerprints; whoever meets under a key is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.graph import components
from riskloom.session import staged

SEED = 42
MAX_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_POLYNOMIAL = 0b110001110101
SHORT_RUN = 8


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are what ASCII white space separates after lower-casing A-Z. A text with
    fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    counts = np.zeros(64, np.int64)
    n = len(words) - shingle + 1
    for start in range(0, n, 1 << 16):
        part = words[start:start + (1 << 16) + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * counts > n, bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fp) and the columns of type long in ``keep``: one row per row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "fp", *keep])

    schema = ", ".join(f"{name} long" for name in ("doc_id", "fp", *keep))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *keep).mapInArrow(run, schema)


def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the 23 single bits, and for each syndrome the six error patterns that lead to
    codewords within four bits (the nearest first, repeated if there is no other)."""
    single = []
    for bit in range(23):
        rest = 1 << bit
        for shift in range(22, 10, -1):
            if rest >> shift & 1:
                rest ^= GOLAY_POLYNOMIAL << (shift - 11)
        single.append(rest)
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            nearest = errors[syndrome]
            if weight < 4 or nearest[0].bit_count() == 3:
                nearest.append(sum(1 << b for b in bits))
    return np.array(single, np.int64), np.array([(e + e[:1] * 6)[:6] for e in errors], np.int64)


class GolayKeys:
    """Keys of fingerprints: ``own`` to be found under, ``near`` to search with."""

    def __init__(self):
        single, self.errors = _golay_errors()
        low = np.zeros(1 << 12, np.int64)
        high = np.zeros(1 << 11, np.int64)
        for table, first in ((low, 0), (high, 12)):
            for i in range(len(table).bit_length() - 1):
                table[1 << i:2 << i] = table[:1 << i] ^ single[first + i]
        self.low, self.high = low, high

    def codewords(self, segment: np.ndarray) -> np.ndarray:
        """Indices of the codewords within four bits of each segment, six columns."""
        syndrome = self.low[segment & 0xFFF] ^ self.high[segment >> 12]
        return (segment[:, None] ^ self.errors[syndrome]) >> 11

    def rows(self, fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(key, fingerprint) rows; a key's lowest bit is 1 where the row only searches."""
        near = [self.codewords((fps >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64))
                for at, width in SEGMENTS]
        keys, owners = [], []
        for pair, (i, j) in enumerate(combinations(range(3), 2)):
            both = (pair << 24 | near[i][:, :, None] << 12 | near[j][:, None, :]).reshape(len(fps), 36) << 1
            first_i, first_j = (_first(near[x]) for x in (i, j))
            real = (first_i[:, :, None] & first_j[:, None, :]).reshape(len(fps), 36)
            keys += [both[:, 0], (both | 1)[:, 1:][real[:, 1:]]]
            owners += [fps, np.repeat(fps, real[:, 1:].sum(1))]
        return np.concatenate(keys), np.concatenate(owners)


def _first(codes: np.ndarray) -> np.ndarray:
    """False where a column only repeats the first."""
    real = codes != codes[:, :1]
    real[:, 0] = True
    return real


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    golay = GolayKeys()
    for batch in batches:
        fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(fps), 2000):
            keys, owners = golay.rows(fps[start:start + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(keys >> 1), pa.array(owners.view(np.int64))], ["key", "fp"])


def _linked(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of one key as far as steps of ``max_bits`` do.

    Walks from one fingerprint to its neighbours among those not yet reached, so a
    dense group costs about one comparison per member and gives one link each.
    """
    rest = np.unique(fps)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            close = np.bitwise_count(rest ^ reached.pop()) <= max_bits
            if close.any():
                new, rest = rest[close], rest[~close]
                yield np.full(len(new), root), new
                reached.extend(new)


def _link_rows(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            key, fp = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(key):
                continue
            cut = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
            if cut or (waiting and waiting[-1][0][-1] != key[0]):
                yield from _links_of(waiting + [(key[:cut], fp[:cut])], max_bits)
                waiting = []
            waiting.append((key[cut:], fp[cut:]))
        if waiting:
            yield from _links_of(waiting, max_bits)

    return run


def _links_of(parts: list[tuple[np.ndarray, np.ndarray]], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by key, with each key's rows complete."""
    key, fp = (np.concatenate(x) for x in zip(*parts))
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    lengths = np.diff(np.r_[starts, len(key)])
    found = []
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        found += _linked(fp[start:start + length], max_bits)
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    key, fp = key[short], fp[short]
    for step in range(1, SHORT_RUN):
        near = (key[step:] == key[:-step]) & (np.bitwise_count(fp[step:] ^ fp[:-step]) <= max_bits)
        near &= fp[step:] != fp[:-step]
        found.append((fp[:-step][near], fp[step:][near]))
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def link_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints (column ``fp``) whose components are those of all
    pairs that differ in at most ``max_bits`` bits (three at most, which the keys allow for)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    keys = fps.select("fp").mapInArrow(_key_rows, "key long, fp long")
    keys = keys.repartition("key").sortWithinPartitions("key")
    return keys.mapInArrow(_link_rows(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of ``max_bits`` bits or fewer.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per row
    of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id in its group. Null and empty texts have fingerprint zero and form a group
    like any other; rows without a doc_id take part, and the smallest of a group's
    other ids names it. An empty table gives an empty result.
    """
    return grouped(staged(fingerprints(docs, shingle), "simhash"), max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def grouped(each: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows of ``each`` (doc_id, fp, ...) with ``component``, which tells groups apart, and ``component_id``, the
    smallest doc_id in the group, which groups can share if rows with one doc_id differ."""
    groups = staged(each.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    reach = components(link_fingerprints(groups, max_bits)).withColumnRenamed("node", "fp")
    linked = groups.join(reach, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("fp", "component", "component_id")
    return each.join(named, "fp")
