"""Vector operators and external enrichment on made-up rows."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import vectors as vx
from riskloom.operators.encoder import WordEncoder


def test_normalize_fill_collect(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0, None]), (2, [0.0, 0.0, 0.0]), (3, None)], "id int, v array<float>")
    got = {r["id"]: r["n"] for r in df.select("id", vx.l2_normalize("v").alias("n")).collect()}
    assert got[1] == [0.6000000238418579, 0.800000011920929, None] and got[2] == [0.0, 0.0, 0.0] and got[3] is None
    filled = {r["id"]: r["f"] for r in df.select("id", vx.fill_vector("v", 3).alias("f")).collect()}
    assert filled[1] == [3.0, 4.0, 0.0] and filled[3] == [0.0, 0.0, 0.0]
    wide = vx.expand(df, "v", 3)
    back = vx.collect(wide.select("id", "emb_2", "emb_0", "emb_1"))
    assert {r["id"]: r["embedding"] for r in back.collect()} == {1: [3.0, 4.0, None], 2: [0.0, 0.0, 0.0], 3: [None] * 3}


def test_word_encoder(spark):
    words = spark.createDataFrame([("w", "solar", [3.0, 0.0]), ("w", "grid", [0.0, 4.0]), ("x", "tools", [9.0, 9.0])],
                                  "encoder string, token string, vector array<float>")
    texts = spark.createDataFrame([(1, "Solar GRID tools"), (2, ""), (3, None), (4, "solar, solar")], "id int, t string")
    encoder = WordEncoder.from_table(words, "w")
    got = {r["id"]: r["vector"] for r in encoder.encode(texts, "t", "id").collect()}
    assert [round(x, 6) for x in got[1]] == [0.6, 0.8] and got[4] == [1.0, 0.0]
    assert got[2] == got[3] == [0.0, 0.0]
    with pytest.raises(ValueError, match="no word vectors"):
        WordEncoder.from_table(words, "y")


def test_texts_are_encoded_where_they_are(spark, capsys):
    words = spark.createDataFrame([("solar", [3.0, None]), ("solar", [0.0, 4.0]), (None, [1.0, 1.0])], "token string, vector array<float>")
    texts = spark.range(3).select("id", F.lit("Solar one").alias("t"))
    encoded = WordEncoder("w", words, 2).encode(texts, "t", "id")
    assert [[round(x, 6) for x in r["vector"]] for r in encoded.collect()] == [[0.6, 0.8]] * 3
    encoded.explain()
    assert "Exchange" not in capsys.readouterr().out
