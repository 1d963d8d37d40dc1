"""Language identification with a string kernel and kernel ridge regression.

The kernel of two texts is the number of letter n-grams (two and three symbols, word
ends included) that both have, over the geometric mean of how many each has; how
often an n-gram occurs doesn't count. A Nyström map built on a few landmark texts turns
it into vectors, on which a ridge regression separates each language from the rest.
Landmarks, map and regression weights multiply out to one weight for each n-gram and
language, so texts are scored by a matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import by_bytes, tidy

UNKNOWN = "und"
SYMBOLS = 64
GRAMS = SYMBOLS ** 3 + SYMBOLS ** 2
PART = 1 << 18
SURE_GRAMS = 10  # counted as familiar in every text, so that a few odd n-grams don't rule out a short one
LEAST_FAMILIAR = 0.5  # of what is usual in a language


@cache
def _symbol_table() -> np.ndarray:
    """Symbol of each code point: 0 for what isn't a letter, 1 to 26 for a to z, others share 27 to 63."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    table[letters] = 27 + letters % 37
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


def grams(text: str) -> np.ndarray:
    """Codes of the different n-grams of two and three symbols in a text, in order.

    A long text is worked through part by part, so it takes little more memory than its symbols.
    """
    text = text.lower()
    parts = [_symbol_table()[np.frombuffer(text[i:i + PART].encode("utf-32-le", "replace"), np.uint32)]
             for i in range(0, len(text), PART)]
    symbols = np.concatenate([[0], *parts, [0]]).astype(np.uint8)
    symbols = symbols[np.r_[True, (symbols[1:] != 0) | (symbols[:-1] != 0)]]  # one word end between words
    seen = np.zeros(GRAMS, bool)
    for i in range(0, len(symbols) - 1, PART):
        part = symbols[i:i + PART + 2].astype(np.int32)
        pairs = part[:-1] * SYMBOLS + part[1:]
        seen[pairs[:-1] * SYMBOLS + part[2:]] = True
        seen[pairs + SYMBOLS ** 3] = True
    return np.flatnonzero(seen)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram in ``known`` and a column for each language.

    ``familiar`` says which of these n-grams each language's landmarks have, ``least`` the share of a
    text's n-grams that must be among them for the text to be in that language.
    """

    languages: list[str]
    known: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    familiar: np.ndarray
    least: np.ndarray

    def recognise(self, text: str) -> str | None:
        """The best of the languages that a text fits, or None if it is in none of them, however many there are."""
        codes = grams(text)
        seen = np.zeros(GRAMS, bool)
        seen[codes] = True
        own = np.flatnonzero(seen[self.known])
        fits = (self.familiar[own].sum(0) + SURE_GRAMS) / (len(codes) + SURE_GRAMS) >= self.least
        if not fits.any():
            return None
        scores = self.weights[own].sum(0) / np.sqrt(max(1, len(codes))) + self.offset
        return self.languages[int(np.where(fits, scores, -np.inf).argmax())]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Each language's score for each text, about 1 where it fits and -1 where not."""
        seen = np.zeros(GRAMS, bool)
        rows = np.zeros((len(texts), len(self.known)), np.float32)
        for i, text in enumerate(texts):
            codes = grams(text)
            seen[codes] = True
            rows[i] = seen[self.known] / np.sqrt(max(1, len(codes)))
            seen[codes] = False
        return rows @ self.weights + self.offset


def sample_per_language(docs: DataFrame, rows: int) -> DataFrame:
    """(lang, text): ``rows`` texts of each language, or all it has, those with the least hashes."""
    hashed = docs.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    last = Window.partitionBy("lang").orderBy("hash")
    cut = hashed.select("lang", "hash").distinct().withColumn("place", F.row_number().over(last)).where(F.col("place") <= rows)
    cut = cut.select("lang", "hash")
    return hashed.join(cut, ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")


def train(docs: DataFrame, rows_per_language: int = 400, landmarks_per_language: int = 24, ridge: float = 0.01) -> LanguageModel:
    """Fit a model on the rows of ``docs`` (text, lang) that have both.

    Learns from ``rows_per_language`` texts of each language, chosen by hash among all
    rows; the first ``landmarks_per_language`` of them are landmarks. Only the n-grams of
    the chosen texts reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grams(t).tolist() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["lang", "grams"])

    chosen = sample_per_language(docs, rows_per_language).mapInArrow(run, "lang string, grams array<int>").toArrow()
    langs = np.array(chosen.column("lang").to_pylist(), object)
    sets = [np.asarray(g.values, np.int64) for g in chosen.column("grams")]
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros(0), np.zeros((0, 0), bool), np.zeros(0))
    order = sorted(range(len(sets)), key=lambda i: (langs[i], len(sets[i]), sets[i].tobytes()))
    langs, sets = langs[order], [sets[i] for i in order]
    marks = np.concatenate([np.flatnonzero(langs == x)[::max(1, int((langs == x).sum()) // landmarks_per_language)]
                            for x in languages])
    known = np.unique(np.concatenate([sets[i] for i in marks]))
    base = np.stack([np.isin(known, sets[i]) / np.sqrt(max(1, len(sets[i]))) for i in marks]).astype(np.float32)
    kernel = np.stack([np.isin(known, s) / np.sqrt(max(1, len(s))) for s in sets]).astype(np.float32) @ base.T
    values, vectors = np.linalg.eigh(base @ base.T)
    good = values > 1e-6 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    mapped = kernel @ whiten
    goal = np.where(langs[:, None] == np.array(languages, object), 1.0, -1.0)
    middle, mean = mapped.mean(0), goal.mean(0)
    gram = (mapped - middle).T @ (mapped - middle) + ridge * len(sets) / len(marks) * np.eye(mapped.shape[1])
    weights = np.linalg.solve(gram, (mapped - middle).T @ (goal - mean))
    familiar, least = zip(*(_familiar(langs == x, marks, sets) for x in languages))
    return LanguageModel(languages, known, (base.T @ whiten @ weights).astype(np.float32), mean - middle @ weights,
                         np.stack(familiar, 1)[known], np.array(least))


def _familiar(own: np.ndarray, marks: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """Which n-grams a language's landmarks have, and the least share of them in a text of that language.

    That is a fixed part of the median over the language's texts, each held against the landmarks other than itself.
    """
    held = np.bincount(np.concatenate([sets[i] for i in marks if own[i]]), minlength=GRAMS)
    landmarks = set(marks.tolist())
    shares = [((held[sets[i]] > (i in landmarks)).sum() + SURE_GRAMS) / (len(sets[i]) + SURE_GRAMS) for i in np.flatnonzero(own)]
    return held > 0, LEAST_FAMILIAR * float(np.median(shares))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.full(len(batch), UNKNOWN, object)
            score = np.zeros(len(batch))
            texts = batch.to_numpy()
            written = np.array([i for i, t in enumerate(texts) if model.languages and has_letter(t)], int)
            for rows in np.split(written, range(256, len(written), 256)):
                if len(rows):
                    scores = model.scores(texts[rows])
                    found[rows] = np.array(model.languages, object)[scores.argmax(1)]
                    score[rows] = np.clip((scores.max(1) + 1) / 2, 0, 1)
            yield pd.DataFrame({"lang_pred": found, "score": score})

    return predict(text)


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has letters and is in one of the model's languages, which ``lang`` then names.

    If the model learned no language, all texts with letters stay, and ``lang`` as it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts = [t if has_letter(t) else None for t in batch.column("text").to_pylist()]
            if model.languages:
                found = pa.array([t and model.recognise(t) for t in texts], pa.string())
                batch = batch.set_column(batch.schema.get_field_index("lang"), "lang", found)
                yield batch.filter(found.is_valid())
            else:
                yield batch.filter(pa.array([t is not None for t in texts]))

    return docs.mapInArrow(tidy(run), docs.schema)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): the language that scores highest for each whole text.

    One row per row of ``docs``, other columns ignored. A null text, one without a letter
    and every text under a model that learned nothing get ``und`` with score 0.
    """
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
