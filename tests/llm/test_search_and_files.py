"""Token files, spelling variants and lexical search against plain computations on made-up texts."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import lexical_search, spelling
from riskloom.llm.jobs import tokenizer_file
from riskloom.llm.token_files import read_ids, write_ids
from riskloom.llm.word_packing import pack, unpack

rng = random.Random(11)
ODD = [None, "", " ", "A b, a B.", "é́ ÉTÉ ΣΟΣ <|endoftext|>x", "\x1c\x85\xa0　...", "It's 3.14,", "x" * 5000,
       "word " * 40_000]
SCHEMA = "doc_id long, text string, score int, ids int, n int"


def docs(spark, texts):
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id a")] if texts else []
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)


def test_packed_numbers_come_back():
    numbers = np.array([rng.getrandbits(rng.randint(0, 64)) for _ in range(3000)] + [0] * 200, np.uint64)
    lengths = np.array([0, 1, 0, 2999, 200, 0])
    words, ends = pack(numbers, np.cumsum(lengths))
    assert (unpack(words, ends, lengths) == numbers).all()
    assert len(pack(np.zeros(60), np.array([60]))[0]) == 1


def test_files_hold_the_tokenizers_ids(spark, tmp_path):
    texts = ODD + ["".join(rng.choices("ab'sS. ,\n\xa0é́Σ1२日😀", k=60)) for _ in range(500)]
    table = docs(spark, texts)
    path = tokenizer_file("word_bpe_49k.json")
    write_ids(table, path, str(tmp_path / "ids"), end_id=2)
    got = sorted(read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    want = sorted(((-1 if r.doc_id is None else r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2])
                   for r in table.collect()), key=lambda r: r[0])
    assert [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0] + [len(ids) for _, ids in want])[:-1].tolist()


def edits_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [20_000, 20])
def test_spelling_variants_equal_a_search_of_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    words = ["".join(rng.choices("aBé", k=rng.randint(5, 7))) for _ in range(150)] + ["z" * 300, "z" * 299 + "y"]
    table = docs(spark, [*ODD, *(" ".join([w] * rng.choice([3, 5, 6, 40, 300]) + ["9"]) for w in words)])
    n = Counter(w for r in table.collect() for w in re.findall("[a-zÀ-ÿ]+", (r.text or "").encode().lower().decode()))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if abs(len(a) - len(b)) < 2 and edits_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = [(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in sorted(n)]
    assert sum(f is not None for f in form.values()) > 5
    assert sorted(map(tuple, spelling.group_spellings(table).collect())) == want


@pytest.mark.parametrize("item_bytes", [16 << 20, 300])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "PAIRS", 500)
    texts = ODD + [" ".join(rng.choices(["a", "b", "É", "é", "c3", "d-e", "F"], k=rng.randint(0, 30))) for _ in range(200)]
    items = [(0, "a a É f"), (1, None), (2, ""), (3, "nowhere"), (None, "d c3"), (4, "b"), (4, "b"), (4, "é"), (5, "x y")]
    table = docs(spark, texts)
    counts = [(r.doc_id, Counter(lexical_search.terms_of(r.text))) for r in table.collect()]
    documents, total = sum(map(bool, (c for _, c in counts))), sum(c.total() for _, c in counts)
    want = []
    for item, terms in [(0, "a a É f"), (None, "d c3"), (4, "b é"), (5, "x y")]:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in o for _, o in counts) + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in lexical_search.terms_of(terms))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        want += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:10], 1)]
    got = lexical_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = docs(spark, [])
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    write_ids(none, tokenizer_file("word_bpe_49k.json"), str(tmp_path / "ids"), end_id=2)
    assert read_ids(spark, str(tmp_path / "ids")).count() == 0
    assert spelling.group_spellings(none).count() == 0
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(docs(spark, ODD), items.limit(0)).count() == 0
