"""Token ids of whole corpora in files that training jobs can read from any document on.

A file is a Parquet file whose rows are blocks of neighbouring documents. A block holds the ids
of its documents as Simple-8b words, and where each document's words end, so one document or
all of them are decoded with a few array operations. Spark writes the files, so a lost executor
leaves no part of one behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import SLICE_BYTES, by_bytes
from riskloom.llm.terms import numbering
from riskloom.llm.word_packing import pack, unpack

KEPT_CHUNKS = 600_000
KEPT_BYTES = 96 << 20
LAST_LETTER = "\xff"
# byte-level tokenizers write a byte as the character of that number, but those without a glyph from 256 on
BYTE_LETTERS = {byte: 256 + place for place, byte in enumerate([*range(33), *range(127, 161), 173])}
BLOCKS = pa.schema([("file", pa.int32()), ("before", pa.int64()), ("ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("word_ends", pa.list_(pa.int64())), ("words", pa.binary())])
BLOCK_COLUMNS = ("file int, before long, ids long, doc_ids array<long>, lengths array<long>, "
                 "word_ends array<long>, words binary")
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(lengths.sum())


class ChunkEncoder:
    """Ids of texts from a tokenizer that never joins what white space parts, and ignores the case of a-z.

    So each distinct chunk of text between white space is encoded once and then looked up; chunks that
    differ in case or in a closing full stop or comma share the ids of their word. All is forgotten
    when it grows over a limit.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.numbers, self.words, self.kept = numbering(), {}, 0
        self.ids, self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, word: str) -> tuple[int, ...]:
        if word.isalpha() and (word.isascii() or max(word) <= LAST_LETTER):
            # what the tokenizer's normaliser and splitter would hand to its model
            plain = word.lower()
            if not plain.isascii():
                plain = plain.encode().decode("latin-1").translate(BYTE_LETTERS)
            return tuple([t.id for t in self.model.tokenize(plain)])
        return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _learn(self, chunks: list[str]) -> None:
        """Add the ids of new chunks."""
        parts = []
        for chunk in chunks:
            word = chunk.rstrip(".,")
            # after a letter, the tokenizer parts these marks from what stands before them
            if not word.isalpha():
                parts.append((chunk, ""))
            else:
                parts.append((word.lower() if word.isascii() else word, chunk[len(word):]))
        new = {w: self._ids(w) for w in set(chain.from_iterable(parts)).difference(self.words)}
        self.words |= new
        found = [self.words[word] + self.words[mark] if mark else self.words[word] for word, mark in parts]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int64, lengths.sum()))
        self.kept += 2 * sum(map(len, chunks)) + 16 * int(lengths.sum())

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        if len(self.numbers) > KEPT_CHUNKS or self.kept > KEPT_BYTES:
            self.forget()
        known = len(self.numbers)
        chunks = pc.ascii_split_whitespace(texts)
        ends = np.cumsum(pc.list_value_length(chunks).to_numpy(), dtype=np.int64)
        distinct = chunks.flatten().dictionary_encode()
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct.dictionary.to_pylist()), np.int64)
        self._learn(list(islice(self.numbers, known, None)))
        codes = numbers[distinct.indices.to_numpy()]
        each = self.lengths[codes]
        return self.ids[spans(self.starts[codes], each)], np.diff(np.append(0, np.cumsum(each))[ends], prepend=0)


@lru_cache(maxsize=1)
def kept_encoder(definition: str) -> ChunkEncoder:
    """One encoder for all tasks of a worker process, so that they share the chunks it knows."""
    return ChunkEncoder(definition)


def _with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def _blocks(definition: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, before = kept_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in by_bytes(batches, most=2 * SLICE_BYTES):
            ids, lengths = encoder.encode(batch.column("text"))
            if end_id is not None:
                ids, lengths = _with_end(ids, lengths, end_id)
            words, word_ends = pack(ids, np.cumsum(lengths))
            row = [file, before, len(ids), batch.column("doc_id"), lengths, word_ends, words.astype("<u8").tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)
            before += len(ids)

    return run


def write_ids(docs: DataFrame, tokenizer_file: str, path: str, end_id: int | None = None) -> None:
    """Write the ids of every whole text to ``path``, in ascending order of doc_id.

    A null text is empty; an empty one has only ``end_id``, if given. Rows without a doc_id come first, and
    rows that share one are ordered by a hash of their texts. An empty table leaves no block. Other columns
    are ignored. The tokenizer must never join what white space parts, nor keep white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("tag"),
                        text.alias("text"))
    ordered = keyed.repartitionByRange("doc_id", "tag").sortWithinPartitions("doc_id", "tag")
    blocks = ordered.select("doc_id", "text").mapInArrow(_blocks(definition, end_id), BLOCK_COLUMNS)
    blocks.write.option("compression", "none").parquet(path)


def _documents(before_file: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "words"):
            for row in range(batch.num_rows):
                of = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths, word_ends = (of[c].values.to_numpy() for c in ("lengths", "word_ends"))
                ids = unpack(np.frombuffer(of["words"].as_py(), "<u8"), word_ends, lengths).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                start = before_file[of["file"].as_py()] + of["before"].as_py() + ends - lengths
                parts = [ids[4 * a:4 * b] for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [of["doc_ids"].values, pa.array(start), pa.array(lengths), pa.array(parts, pa.binary())],
                    schema=DOCUMENTS)

    return run


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: doc_id, start (ids of all documents before it), n_tokens and ids,
    unsigned 32-bit integers in little-endian order. Files without a block give an empty table.

    Only the number of ids in each file, a row per file, comes to the driver.
    """
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    sizes = sorted((r["file"], r["ids"]) for r in blocks.groupBy("file").agg(F.sum("ids").alias("ids")).collect())
    before = dict(zip((f for f, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
    return blocks.mapInArrow(_documents(before), "doc_id long, start long, n_tokens long, ids binary")
