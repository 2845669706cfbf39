"""Piece encoding against the library the vocabulary was made for."""

from __future__ import annotations

import os
import random

import pytest

from finplan.llm import pieces

PARTS = ["a", "th", "ing", " ", "  ", " " * 17, "\n", "'s", "é", "9", "中", "龘", "\x1c", "\x00", "!", "...", "<s>", "</s>", " the", "====", "\t", "▁",
         "aba", "\r\n", ";\r", "ss", "ti", "on", "tion", "ER", "　"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=model_path)


def test_ids_and_texts_equal_the_library(library, model_path):
    pick = random.Random(3)
    texts = ["".join(pick.choices(PARTS, k=pick.randrange(40))) for _ in range(3_000)]
    texts += ["".join(pick.choices("abdeorstin", k=pick.randrange(60))) for _ in range(3_000)]
    texts += [" " * i + "the" * (i % 2) for i in range(70)] + ["=" * i + "-" * (i // 2) for i in range(90)]
    texts += ["x" * 200_000, " " * 200_000, "ab" * 100_000, "".join(pick.choices("abcdefghijklmnop", k=100_000))]
    vocabulary = pieces.Vocabulary(pieces.read_vocabulary(model_path))
    for text, ids in zip(texts, vocabulary.encode(texts)):
        assert ids.tolist() == library.encode(text), text[:80]
        assert vocabulary.decode(ids.tolist()) == library.decode(ids.tolist()), text[:80]


def test_any_ids_decode_like_the_library(library, model_path):
    pick = random.Random(4)
    vocabulary = pieces.Vocabulary(pieces.read_vocabulary(model_path))
    for _ in range(3_000):
        ids = [pick.choice([pick.randrange(259), pick.randrange(32_000), 28705]) for _ in range(pick.randrange(8))]
        assert vocabulary.decode(ids) == library.decode(ids), ids


def test_one_merge_may_come_before_the_rest_of_its_round():
    # A made-up vocabulary in which "abst" is due before a second "ab", but only once the first one is there.
    texts = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), "st", "bs", "abs", "abst", "absta", "ab", *"abst▁"]
    vocabulary = pieces.Vocabulary((texts, [-float(i) for i in range(len(texts))], [2, *[6] * 256, *[1] * 11]))

    def one_by_one(symbols):
        while True:
            due = [(texts.index(a + b), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in texts]
            if not due:
                return [texts.index(s) for s in symbols]
            i = min(due)[1]
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]

    pick = random.Random(5)
    for text in ["abstab", "abstabstab", *("".join(pick.choices("abst", k=12)) for _ in range(500))]:
        assert vocabulary.encode([text])[0].tolist() == one_by_one(["▁", *text]), text


def test_rows_keep_their_columns(spark, library, model_path):
    rows = [(1, None, "x"), (2, "", "y"), (3, "two words", None), (3, "two words", None), (None, "no key " * 9_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(2)
    back = pieces.decode(pieces.encode(docs, model_path, keep=docs.columns), model_path, keep=["doc_id", "ids", "text", "decoded"])
    got = [(r["doc_id"], r["ids"], r["decoded"]) for r in back.collect()]
    assert sorted(got, key=repr) == sorted([(i, library.encode(t or ""), t or "") for i, t, _ in rows], key=repr)
    odd = spark.createDataFrame([(1, None), (2, [264, None, 287])], "doc_id long, ids array<int>")
    assert sorted(map(tuple, pieces.decode(odd, model_path).collect())) == [(1, ""), (2, "a b")]
    assert pieces.decode(pieces.encode(docs.where("false"), model_path), model_path).count() == 0
