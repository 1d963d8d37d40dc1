"""A pretrained word-level text encoder: a table of word vectors, which goes to every task.

A text's vector is the sum of its known words' vectors, scaled to unit length. Words
are runs of letters and digits in lower case; unknown words add nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.vectors import l2_normalize

WORD = r"[\p{L}\p{N}\p{M}]+"


@dataclass
class WordEncoder:
    """``words`` has one row per word: token, vector (all of ``width`` elements).

    They are part of the model, whose size doesn't depend on the texts, and come to the driver.
    """

    name: str
    words: DataFrame
    width: int

    @classmethod
    def from_table(cls, table: DataFrame, name: str) -> "WordEncoder":
        words = table.where(F.col("encoder") == name).select("token", "vector")
        width = words.agg(F.max(F.size("vector"))).first()[0]
        if not width:
            raise ValueError(f"no word vectors for encoder {name}")
        return cls(name, words, width)

    def encode(self, df: DataFrame, text_col: str, key: str, out: str = "vector") -> DataFrame:
        """Add the vector of ``text_col``; rows stay where they are, so nothing is shuffled and ``key`` isn't read.

        A null text, or one without a known word, gives a zero vector.
        """
        words = self.words.where("token is not null").toArrow()
        row = {token: i for i, token in enumerate(dict.fromkeys(words.column("token").to_pylist()))}
        known, vectors = pa.array(row, pa.string()), np.zeros((len(row), self.width))
        for token, vector in zip(words.column("token").to_pylist(), words.column("vector").to_pylist()):
            vectors[row[token], :len(vector or ())] += [x or 0.0 for x in vector or ()]

        @F.arrow_udf("array<double>")
        def total(found: pa.Array) -> pa.Array:
            word = pc.index_in(found.flatten(), value_set=known)
            text, word = pc.list_parent_indices(found).filter(word.is_valid()).to_numpy(), word.drop_null().to_numpy()
            sums = np.stack([np.bincount(text, vectors[word, i], len(found)) for i in range(vectors.shape[1])], 1)
            ends = pa.array(np.arange(len(found) + 1) * vectors.shape[1], pa.int32())
            return pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))

        found = F.regexp_extract_all(F.lower(text_col), F.lit(WORD), F.lit(0))
        return df.withColumn(out, total(found)).withColumn(out, l2_normalize(out).cast("array<float>"))
