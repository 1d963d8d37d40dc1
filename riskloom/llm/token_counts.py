"""Token counts of documents without encoding them.

A byte-level tokenizer first splits a text into pre-tokens and then each of these into
pieces, whatever stands around it. So a worker counts the pieces of each distinct pre-token
when it first meets it, and a document's count is the sum over its pre-tokens. Documents stay
where they are read: nothing is shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import by_bytes, tidy
from riskloom.llm.terms import numbering

KEPT_TERMS = 400_000
KEPT_LETTERS = 16 << 20

# the split that byte-level tokenizers with use_regex make
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# characters that Unicode versions class differently; texts with one are split by the tokenizer itself
UNSETTLED = regex.compile(r"[՘֋֌࢏౜೜₏₝-₟꟎-꟱꭬꭭"
                          r"\U00010000-\U0010ffff]")


class PieceCounter:
    """Splits texts as a byte-level tokenizer does, its special strings as terms of their own, and counts their pieces.

    The counts of terms are kept, and all forgotten when they grow over a limit.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if self.tokenizer.normalizer is not None or any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("tokenizers with a normaliser or with trimming special tokens are not supported")
        self.special = regex.compile("(" + "|".join(regex.escape(t.content) for t in added) + ")") if added else None
        self.forget()

    def forget(self) -> None:
        self.numbers, self.pieces, self.letters = numbering(), np.zeros(0, np.int64), 0

    def split(self, text: str) -> Iterable[str]:
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                yield part
            elif part.isascii() or not UNSETTLED.search(part):
                yield from PRE_TOKENS.findall(part)
            else:
                yield from (part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part))

    def _learn(self, terms: list[str]) -> None:
        found = [len(e) for start in range(0, len(terms), 5000)
                 for e in self.tokenizer.encode_batch(terms[start:start + 5000], add_special_tokens=False)]
        self.pieces = np.append(self.pieces, np.array(found, np.int64))
        self.letters += sum(map(len, terms))

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of pieces of each text."""
        if len(self.numbers) > KEPT_TERMS or self.letters > KEPT_LETTERS:
            self.forget()
        flat, ends = array("i"), []
        for text in texts:
            flat.extend(map(self.numbers.__getitem__, self.split(text)))
            ends.append(len(flat))
        self._learn(list(islice(self.numbers, len(self.pieces), None)))
        return np.diff(np.append(0, np.cumsum(self.pieces[np.array(flat, np.int32)]))[ends], prepend=0)


@lru_cache(maxsize=1)
def kept_counter(definition: str) -> PieceCounter:
    """One counter for all tasks of a worker process, so that they share the terms it knows."""
    return PieceCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Tokens of every whole text as the tokenizer in a file gives them, without added ones.

    One row per row of ``docs``: doc_id, n_bytes, n_tokens and over_limit (more than ``limit``
    tokens). Null and empty texts have none. An empty table gives an empty result. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    PieceCounter(definition)  # refuses tokenizers that it can't follow before any work starts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_counter(definition)
        for batch in by_bytes(batches):
            texts = batch.column("text")
            counts = pa.array(counter.count(texts.to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), counts],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(tidy(run), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
