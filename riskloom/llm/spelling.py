"""Groups spelling variants: words that are one edit apart, and the frequent form that each belongs to.

One inserted, deleted or replaced letter changes how often letters occur in a word by two at most,
counted over all letters. So the words are points in a k-d tree over their letter counts, and a
search visits only boxes within that distance; the order of letters is then compared. Words are
searched for by pairs of lengths. Where many words have one length, the upper part of a tree cuts
them into cells, one task each, and a word visits the cells its search reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import by_bytes
from riskloom.session import staged

WORD = re.compile("[a-zÀ-ÿ]+")
COUNTED_WORDS = 200_000
CELL_WORDS = 20_000
SAMPLED_WORDS = 50_000
LEAF = 48
TIMES = 5  # how much more frequent a form is than its variant
CHUNK = 1 << 22


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    for batch in by_bytes(batches):
        for text in batch.column("text").to_pylist():
            counts.update(WORD.findall(text.lower().decode(errors="replace")))
        if len(counts) > COUNTED_WORDS:
            yield rows()
            counts.clear()
    yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (a run of ASCII letters and À to ÿ, only A-Z lower-cased) occurs in all texts."""
    texts = docs.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class LetterTree:
    """A k-d tree over points of small whole numbers, each inner node split at a median."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf)

    def _grow(self, points: np.ndarray, own: np.ndarray, leaf: int):
        if len(own) > leaf:
            values = points[own]
            # the evenest cut between two neighbouring numbers of one letter
            cut = np.clip(np.median(values, axis=0).astype(np.int64), values.min(0), np.maximum(values.max(0), 1) - 1)
            below = (values <= cut).sum(0)
            letter = int(np.argmax(np.minimum(below, len(own) - below)))
            left = values[:, letter] <= cut[letter]
            if left.any() and not left.all():
                return (letter, int(cut[letter]), self._grow(points, own[left], leaf),
                        self._grow(points, own[~left], leaf))
        self.leaves.append(own)
        return len(self.leaves) - 1

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the queries that may have points within ``radius`` there; 0 gives each query's own leaf."""
        letters = queries.shape[1]
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries), np.int64),
                  np.full(letters, -1), np.full(letters, 1 << 30))]
        while stack:
            node, own, far, low, high = stack.pop()
            if isinstance(node, int):
                yield node, own
                continue
            letter, cut, left, right = node
            value = queries[own, letter].astype(np.int64)
            before = np.maximum(np.maximum(low[letter] - value, value - high[letter]), 0)
            for child, bounds in ((left, (low[letter], cut)), (right, (cut + 1, high[letter]))):
                now = far - before + np.maximum(np.maximum(bounds[0] - value, value - bounds[1]), 0)
                near = now <= radius
                if near.any():
                    box = low.copy(), high.copy()
                    box[0][letter], box[1][letter] = bounds
                    stack.append((child, own[near], now[near], *box))


def letters_of(words: list[bytes]) -> np.ndarray:
    """How often each letter is in each word: a row per word of Latin-1 bytes, a column for a to z and À to ÿ each."""
    flat = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    column = np.where(flat < 128, flat - 97, flat - 192 + 26)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * 90 + column, minlength=90 * len(words)).reshape(-1, 90).astype(np.int16)


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether words are one edit apart. Their letters lie along the last axis; the second ones have as many, or one more."""
    letters, replaced = shorter.shape[-1], shorter.shape[-1] == longer.shape[-1]
    # over the letters read so far: whether there was no edit yet, or one
    same, edited = np.array(True), np.array(False)
    for k in range(letters):
        alike = shorter[..., k] == longer[..., k]
        if replaced:
            edited = edited & alike | same & ~alike
        else:
            edited = (edited | same) & (shorter[..., k] == longer[..., k + 1])
        same = same & alike
    return edited if replaced else edited | same


def near_words(words: list[bytes], others: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of ``words`` and ``others`` that are one edit apart; each list has words of one length, the second
    the same length or one more."""
    letters, table = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (words, others))
    tree = LetterTree(letters_of(others), LEAF)
    radius = 2 if letters.shape[1] == table.shape[1] else 1
    for leaf, asked in tree.search(letters_of(words), radius):
        own = tree.leaves[leaf]
        step = max(1, CHUNK // table[own].size)
        for start in range(0, len(asked), step):
            part = asked[start:start + step]
            a, b = np.nonzero(one_edit(letters[part][:, None], table[own][None]))
            yield part[a], own[b]


def _cells(trees: dict[int, LetterTree]):
    """Each word once as a point of its length, and as a query among words of its length and of one letter more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts = letters_of([w.encode("latin-1") for w in batch.column("word").take(pa.array(rows)).to_pylist()])
                for other, radius, query in ((length, 0, False), (length, 2, True), (length + 1, 1, True)):
                    cells = trees[other].search(counts, radius) if other in trees else [(0, np.arange(len(rows)))]
                    for cell, own in cells:
                        part = batch.take(pa.array(rows[own]))
                        more = (pa.array(np.full(len(own), value), kind)
                                for value, kind in ((other, pa.int32()), (cell, pa.int32()), (query, pa.bool_())))
                        yield pa.RecordBatch.from_arrays([*part.columns, *more], [*part.schema.names, "other", "cell", "query"])

    return run


def _links(cell: pa.Table) -> pa.Table:
    """Near words of a cell, in both directions."""
    points, asking = cell.filter(pc.invert(cell["query"])), cell.filter(cell["query"])
    found = [pa.table({"word": cell["word"][:0], "near": cell["word"][:0], "near_n": cell["n"][:0]})]
    for length in pc.unique(asking["length"]).to_pylist() if points.num_rows else ():
        group = asking.filter(pc.equal(asking["length"], length))
        words, others = ([w.encode("latin-1") for w in side["word"].to_pylist()] for side in (group, points))
        pairs = list(near_words(words, others))
        one, two = (side.take(np.concatenate([pair[k] for pair in pairs])) for k, side in enumerate((group, points)))
        ways = [(one, two)] if len(words[0]) == len(others[0]) else [(one, two), (two, one)]
        found += [pa.table({"word": x["word"], "near": y["word"], "near_n": y["n"]}) for x, y in ways]
    return pa.concat_tables(found)


def group_spellings(docs: DataFrame, least_letters: int = 6, least_times: int = 5) -> DataFrame:
    """Every word of at least ``least_letters`` letters that occurs at least ``least_times`` times in all texts.

    ``near`` words differ by one inserted, deleted or replaced letter. The form of a word is the most frequent of
    them (ties: the first in code-point order), if it occurs five times as often or more, else null. The root
    follows the forms to the last one; it is the word itself if there is none. Returns word, form, root, n, n_near
    and form_n. Null and empty texts have no words, repeated rows count each time, an empty table gives an empty
    result. Other columns are ignored.
    """
    words = staged(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_times))
                   .withColumn("length", F.length("word")), "spelling-words")
    sizes = {r["length"]: r["words"] for r in words.groupBy("length").agg(F.count("*").alias("words")).collect()}
    trees = {}
    large = {length: size for length, size in sizes.items() if size > CELL_WORDS}
    for length, size in large.items():
        # the sample only says where cells are cut; every word is searched
        sample = words.where(F.col("length") == length).select("word").orderBy(F.xxhash64("word")).limit(SAMPLED_WORDS)
        points = letters_of([r["word"].encode("latin-1") for r in sample.collect()])
        trees[length] = LetterTree(points, max(1, len(points) * CELL_WORDS // size))
        trees[length].leaves = []
    cells = words.mapInArrow(_cells(trees), "word string, n long, length int, other int, cell int, query boolean")
    links = cells.groupBy("other", "cell").applyInArrow(_links, "word string, near string, near_n long")
    best = links.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.col1") >= TIMES * F.col("n"), F.struct(F.col("best.near").alias("form"),
                                                                   (-F.col("best.col1")).alias("form_n"))).alias("to"))
    formed = staged(formed.select("word", "n", "n_near", "to.*"), "spelling-forms")
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """(word, root) of all words that have a form. Each step of a chain multiplies the count, so chains are short, and
    each pass doubles how far a word sees."""
    reach = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most, least = formed.agg(F.max("n"), F.min("n")).first()
    steps = int(math.log((most or 1) / (least or 1), TIMES)) if most else 0
    for _ in range(max(steps, 1).bit_length()):
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reach = staged(reach.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       "spelling-roots")
    return reach
