"""Token counts and piece encoding against the tokenizers' own libraries, on made-up texts."""

import random
from sys import getsizeof

import sentencepiece
from tokenizers import Tokenizer

from riskloom.llm import token_counts
from riskloom.llm.jobs import tokenizer_file
from riskloom.llm.pieces import PieceTransducer, _Paths, encode_documents
from riskloom.llm.token_counts import count_tokens

rng = random.Random(4)
LETTERS = "abcdeeeiottttnnss '.▁ \n0123é日😀 "
TEXTS = [None, "", " ", "hello  world's <|endoftext|> end", "<|endoftext|>", "á \t\r\n x", "</s> <0x41> <unk>",
         "internationalization isn't unbelievable; mississippi", "ა" * 50, "x" * 3000]
TEXTS += ["".join(rng.choices(LETTERS, k=80)) for _ in range(300)]


def docs(spark):
    rows = [*enumerate(TEXTS), (7, TEXTS[7]), (None, "no id")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, copies int")


def test_token_counts_equal_the_tokenizer(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = [(r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
            for r in docs(spark).collect()]
    got = [(r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs(spark), path, 512).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert count_tokens(docs(spark).limit(0), path, 512).count() == 0


def test_texts_are_counted_where_they_are_read(spark, capsys):
    count_tokens(docs(spark), tokenizer_file("byte_bpe_50k.json"), 512).explain()
    assert "MapInArrow" in (plan := capsys.readouterr().out) and "Exchange" not in plan


def test_counts_stay_right_when_terms_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_TERMS", 50)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts.PieceCounter(file.read())
    texts = [t or "" for t in TEXTS]
    parts = [counter.count(texts[i:i + 7]).tolist() for i in range(0, len(texts), 7)]
    assert sum(parts, []) == [len(counter.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert len(counter.numbers) < 1000


def test_pieces_equal_the_library_and_decode(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    transducer = PieceTransducer.load(path)
    want = [(r.doc_id, library.encode(r.text or "")) for r in docs(spark).collect()]
    rows = encode_documents(docs(spark), transducer).collect()
    assert sorted(str((r.doc_id, r.token_ids)) for r in rows) == sorted(map(str, want))
    assert all(transducer.decode(ids) == library.decode(ids) for _, ids in want)
    assert all(r.round_trip == ("▁" not in (TEXTS[r.doc_id] or "")) for r in rows if r.doc_id is not None)


def test_paths_of_words_take_little_memory():
    transducer = PieceTransducer.load(tokenizer_file("piece_bpe_32k.model"))
    known = _Paths(transducer)
    transducer.encode("plain words of a text", known)
    assert len(known) == 5 and all(getsizeof(word) + getsizeof(path) < 120 for word, path in known.items())
