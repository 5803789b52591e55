"""SentencePiece ids against the library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from revlake.llm import queries
from revlake.llm.piece_codec import MODEL_FILE, Codec, encode_documents


@pytest.fixture(scope="module")
def library(tokenizers):
    return SentencePieceProcessor(model_file=os.path.join(tokenizers, MODEL_FILE))


@pytest.fixture(scope="module")
def codec(tokenizers):
    return Codec.from_folder(tokenizers)


def test_pieces_in_any_order_encode_as_in_the_library(codec, library):
    chance = random.Random(5)
    signs = [" ", "  ", "▁", "e", "th", "er", "0", "12", "é", "漢", "\n", "\t", "\0", "🙂", "ing", "aa", "==", " "]
    texts = ["".join(chance.choice(signs if chance.random() < .5 else codec.pieces) for _ in range(chance.randrange(1, 15)))
             for _ in range(3000)]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)


@pytest.mark.parametrize("unit", ["a", " ", "漢", "ab", "=-", "word ", "🙂", "\n"])
def test_long_texts_without_a_break(codec, library, unit):
    text = unit * 20_000
    assert codec.encode([text])[0].tolist() == library.encode(text)


def test_any_ids_decode_as_in_the_library(codec, library):
    chance = random.Random(6)
    lists = [[chance.choice([chance.randrange(32_000), chance.randrange(3, 259)]) for _ in range(chance.randrange(8))]
             for _ in range(2000)]
    assert [*map(codec.decode, lists)] == [*map(library.decode, lists)]


def test_every_document_comes_back(spark, corpus, odd_texts, empty, library, tokenizers, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = library.encode([text or "" for text in odd_texts])
    expected = [(row["doc_id"], len(found), digest(",".join(map(str, found))), digest(text or ""))
                for row, found, text in zip(corpus.select("doc_id").collect(), ids, odd_texts)]
    found = queries.piece_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert encode_documents(empty, tokenizers).count() == 0
