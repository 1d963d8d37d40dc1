"""Near-duplicate groups, repeated passages and fingerprints against plain computations on made-up texts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm import line_dedup, simhash, stages, weighted_sampling
from riskloom.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tag string, fp string, component string"
WORDS = [f"word{i}" for i in range(400)]


def table(spark, texts, first=0):
    """Documents with the given texts, and columns named like ones that the operators use themselves."""
    return spark.createDataFrame([(i + first, t, "en", "s", len(t or ""), "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def made_up_texts(seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 200))) for _ in range(60)]
    for text in texts[:25]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), text.upper()]
    return texts + ["", None, " \t\n", "one", "two words", texts[0]]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    fps = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{f:016x}" for f in fps]
    assert [got[i].component_id for i in range(len(texts))] == group


def test_golay_keys_meet_at_three_bits():
    rng = np.random.default_rng(5)
    keys = simhash.GolayKeys()
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, 3, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    searched, of = keys.rows(a)
    own, held = keys.rows(b)
    found = set(zip((searched >> 1).tolist(), of.tolist()))
    holds = {}
    for k, o in zip(own.tolist(), held.tolist()):
        if not k & 1:
            holds.setdefault(o, []).append(k >> 1)
    assert all(any((k, int(x)) in found for k in holds[int(y)]) for x, y in zip(a, b))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_passages_are_cut_from_the_later_document(spark):
    rng = random.Random(1)
    line = [" ".join(rng.choices(WORDS, k=15)) for _ in range(12)]
    texts = ["\n".join(line[:4]), "\n".join([line[5], *line[:3], "", line[6]]), "All rights reserved.\n" + line[7],
             "All rights reserved.\n" + line[8], None, "", "\n".join(line[:4])]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    assert got[1].text == "\n".join([line[5], "", line[6]]) and got[1].repeats_of == [0] and got[1].removed_words == 45
    assert [got[i].text for i in (0, 2, 3, 4, 5, 6)] == [texts[0], texts[2], texts[3], None, "", ""]
    assert line_dedup.drop_repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_passage_whose_lines_come_from_several_documents(spark):
    line = [" ".join(WORDS[10 * i:10 * i + 10]) for i in range(6)]
    texts = ["\n".join(part) for part in (line[:2], line[2:4], line, ["Title", *line, "End"])]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    assert [got[i].text for i in range(3)] == texts[:3]
    assert got[3].text == "Title\nEnd" and got[3].removed_words == 60 and got[3].repeats_of == [2]


def test_every_copy_of_a_passage_is_cut(spark):
    passage = "\n".join(" ".join(WORDS[i:i + 15]) for i in (0, 15))
    texts = [f"{passage}\nbetween\n{passage}", f"one\n{passage}\ntwo\n{passage}\nthree", passage]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    assert [got[i].text for i in range(3)] == [texts[0], "one\ntwo\nthree", ""]
    assert [got[i].removed_words for i in range(3)] == [0, 60, 30]


def test_fingerprints_of_edited_texts(spark):
    texts = [t or "" for t in made_up_texts()]
    got = {r.doc_id: r for r in weighted_sampling.fingerprint_documents(table(spark, texts)).collect()}
    errors = []
    for i, text in enumerate(texts):
        after = texts[i - 1] if i else texts[-1]
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = (set(x.split()) for x in (text, edited))
        errors.append(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1))
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.12
    assert got[0].fingerprint == got[len(texts) - 1].fingerprint


def test_an_empty_table_has_no_fingerprints(spark):
    assert weighted_sampling.fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(WORDS[:80])
    docs = table(spark, [long, long, " ".join(WORDS[100:180]), long + " end"])
    kept = stages.keep_one_of_each_group(docs.unionByName(docs.where("doc_id = 2")))
    assert sorted(r.doc_id for r in kept.collect()) in ([0, 2], [0, 2, 3])
    assert kept.columns == stages.COLUMNS and kept.where(F.col("text").isNull()).count() == 0


def test_groups_that_share_a_doc_id_each_keep_a_document(spark):
    texts = [" ".join(WORDS[:80]), " ".join(WORDS[100:180])]
    docs = table(spark, texts[:1]).unionByName(table(spark, texts[1:])).unionByName(table(spark, texts, first=5))
    assert sorted((r.doc_id, r.text) for r in stages.keep_one_of_each_group(docs).collect()) == [(0, t) for t in texts]
