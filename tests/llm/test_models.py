"""Scoring and search operators against plain computations and held-out rows of made-up data."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import language_id, language_model, mixing, neighbours, quality_rules, stages

rng = random.Random(9)


def test_language_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "ki", "ton", "ra"], "bb": ["sch", "ein", "ung", "er"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(2, 40))), lang)
            for i in range(200) for lang in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    found = docs.where("doc_id % 2 = 1").select("lang", language_id.language_of(F.col("text"), model).alias("f"))
    assert found.where("lang = f.lang_pred").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, ""), (4, "½ 12 ²①")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in language_id.identify_language(odd, model).collect()} == {("und", 0.0)}
    assert language_id.identify_language(docs.limit(1), language_id.train(docs.limit(0))).first().lang_pred == "und"


def test_parts_of_a_long_text_have_its_ngrams(monkeypatch):
    text = "Some words, é 12  and ΣΟΣ " * 50 + "end"
    whole = language_id.grams(text)
    monkeypatch.setattr(language_id, "PART", 7)
    assert language_id.grams(text).tolist() == whole.tolist() and len(language_id.grams("")) == 0


def test_texts_in_other_languages_are_left_out(spark):
    syllables = {"aa": ["ka", "ki", "ton", "ra"], "bb": ["sch", "ein", "ung", "er"], None: ["zwy", "opl", "jmu", "vix"]}
    rows = [(i, " ".join("".join(rng.choices(parts, k=3)) for _ in range(rng.randint(2, 40))), lang, "s", 1)
            for i in range(60) for lang, parts in syllables.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for named in (docs, docs.where("lang is null or lang = 'aa'")):
        kept = stages.keep_known_languages(named)
        assert kept.where("lang is null").count() == 0 and kept.count() == named.where("lang is not null").count()


def test_found_languages_decide_the_mix(spark):
    # made-up texts; some are filed under the other language or under none
    syllables = {"aa": ["ka", "ki", "ton", "ra"], "bb": ["sch", "ein", "ung", "er"]}
    rows = [(i, " ".join("".join(rng.choices(parts, k=3)) for _ in range(30)), lang, "st"[i % 4 == 0])
            for i in range(400) for lang, parts in syllables.items()]
    right = {text: lang for _, text, lang, _ in rows}
    filed = [(i, text, {0: None, 1: "bb"}.get(i % 20, lang), source, len(text)) for i, text, lang, source in rows]
    docs = spark.createDataFrame(filed, "doc_id long, text string, lang string, source string, n_chars long")
    known = stages.keep_known_languages(docs)
    assert all(r.lang == right[r.text] for r in known.collect()) and known.count() == len(rows)
    taken = Counter((r.lang, r.source) for r in stages.mix_sources(known).collect())
    for lang in syllables:  # the second source weighs twice as much as the first in each language
        assert math.isclose(taken[lang, "t"], 2 * taken[lang, "s"], rel_tol=0.05)


def test_documents_stay_if_no_language_is_named(spark):
    rows = [(1, "some words", None, "s", 10), (2, "12 !?", None, "s", 5), (3, None, None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in stages.keep_known_languages(docs).collect()] == [1]


def test_quality_of_held_out_texts(spark):
    good = [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(150)]
    bad = [" ".join([f"W{rng.randrange(500)}"] * 60) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(good + bad), (900, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("label"))
    scored = quality_rules.score_quality(docs, labels, F.col("doc_id") % 3 != 0).where("not learned_from and doc_id < 900")
    assert scored.where(F.col("predicted") == (F.col("doc_id") < 150).cast("int")).count() >= 0.98 * scored.count()
    one = quality_rules.score_quality(docs, labels.where("label = 1"), F.lit(True))
    assert one.agg(F.min("score")).first()[0] > 0.9 and one.count() == 301


def test_language_model_scores(spark):
    texts = [" ".join(f"t{min(rng.randrange(1, 60), rng.randrange(1, 60))}" for _ in range(50)) for _ in range(60)]
    texts += [texts[0]] * 20 + [None, "", "Unseen WORDS here"]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    got = language_model.score_documents(docs, F.col("doc_id") % 5 != 1).collect()
    tokens = [(i, (t or "").lower().split() + ["\n"]) for i, t in [*enumerate(texts), (3, texts[3])]]
    counts = Counter(w for i, words in tokens if i % 5 != 1 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    want = sorted((i, len(words), sum(w in counts for w in words), round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words), 6)) for i, words in tokens)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    copies = [r for r in got if r.held_out and 60 <= r.doc_id < 80]
    assert copies and all(r.score > r.base_score + 5 for r in copies)
    assert language_model.score_documents(docs, F.lit(False)).count() == len(texts) + 1


def test_root_and_state_arcs_are_distributions(spark):
    times = {(0, 1): 8, (0, 2): 2, (1, 1): 12, (1, 2): 15, (1, 0): 3, (2, 0): 7, (2, 1): 10, (2, 2): 3, (3, 3): 1, (3, 0): 0, (0, 3): 0, (4, 0): 0}
    pairs = spark.createDataFrame([(*pair, n) for pair, n in times.items()], "before long, word long, times long")
    total = sum(times.values())
    root = {w: (sum(n for (_, x), n in times.items() if x == w) - 0.5) / total for w in range(4)}
    weight = {(r.before, r.word): r.weight for r in language_model.pair_weights(pairs, total, 0.5, 0.5).collect()}
    assert weight.keys() == times.keys() and weight[4, 0] == 0
    for state in (0, 3):
        seen = [w for w in root if times.get((state, w))]
        rest = 10 ** weight[state, 3 - state] * (1 - sum(root[w] for w in seen))
        assert math.isclose(sum(root[w] * 10 ** weight[state, w] for w in seen) + rest, 1)


def test_a_rare_pair_of_words_counts_in_a_large_corpus(spark):
    filler = " ".join(["the same old words again"] * 5000)
    texts = ["rare pair"] + [filler] * 90 + ["rare pair", "pair rare"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") < 91).collect()}
    assert got[91] > got[92] + 3


def test_neighbours_against_all_pairs(spark):
    random_vectors = np.random.default_rng(2).normal(size=(900, 16)).astype(np.float32)
    random_vectors[500:600] = random_vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [None] * 16), (2060, [float("nan")] * 16), (0, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = random_vectors.astype(float)
    hits = 0
    for query, found in got.items():
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(900), -scores))[:10]) & set(found))
    assert len(got) == 45 and hits >= 0.9 * 450
    assert got[500] == list(range(501, 511))


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), ["a", "b", "c", None][min(3, i % 7)]) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, "a"), (5, "w w", "a")], "doc_id long, text string, source string")
    mix = mixing.mix_to_targets(docs)
    got = mix.groupBy("source").agg(F.first("target"), F.sum("taken"), F.first("source_size"), F.max(F.col("taken") - 3 * F.col("size")))
    by = {r[0]: r[1:] for r in got.collect()}
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    total, target, open_ = sum(x[2] for x in by.values()), {}, dict(weights)
    while open_:
        level = (total - sum(target.values())) / sum(open_.values())
        full = [s for s in open_ if open_[s] * level > 3 * by[s][2]]
        target |= {s: 3.0 * by[s][2] for s in full} if full else {s: w * level for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in target}
    for source, (goal, taken, size, over) in by.items():
        assert math.isclose(goal, target[source], rel_tol=1e-9) and abs(taken - goal) <= 40 and over <= 0
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_to_targets(docs.repartition(3)).collect()))
    assert mixing.mix_to_targets(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs).count() == mix.agg(F.sum("copies")).first()[0]
