"""Tree concatenation gives the same ids as encoding a whole text at once."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from hazmart.llm import bpe

ALPHABETS = ["ab", "aeiounth", "0123456789", "!?.,'", "äßéñ", "漢字仮名交", "a b\n", "\U0001f600\U0001f680é", " \t\n",
             "abcdefghijklmnopqrstuvwxyz", "'st re!ll"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.mark.parametrize("part_chars", [7, 50])
def test_ids_equal_those_of_the_whole_text(library, part_chars):
    rng = random.Random(5)
    own = bpe.Codec(bpe.vocabulary_path(), part_chars)
    texts = ["", " ", "a", "<|endoftext|>", "x" * 40 + "<|endoftext|>" * 9 + "y" * 99, "don't" * 60]
    for alphabet in ALPHABETS:
        texts += ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(40)]
    texts += ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(300)) for _ in range(100)]
    encoded = own.encode(texts)
    assert encoded == [library.encode(x, add_special_tokens=False).ids for x in texts]
    assert own.decode(encoded) == texts


def test_digests_of_documents(spark, library):
    texts = [None, "", "Plain words, and 12 numbers.", "naïve " * 3, "A" * 50_000, "A" * 50_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = {r.doc_id: r for r in bpe.token_digests(rows, bpe.vocabulary_path()).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_encoding_and_decoding_round_trip_in_spark(spark):
    rows = spark.createDataFrame([(1, "One text"), (2, None)], "doc_id long, text string")
    path = bpe.vocabulary_path()
    back = {r.doc_id: r.text for r in bpe.decode_documents(bpe.encode_documents(rows, path), path).collect()}
    assert back == {1: "One text", 2: ""}
    assert bpe.token_digests(rows.limit(0), path).count() == 0


def test_words_of_a_large_vocabulary_are_encoded_once():
    own, asked = bpe.Codec(bpe.vocabulary_path()), []

    class Counting:
        def encode_batch_fast(self, words, **options):
            asked.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    tokenizer, own.tokenizer = own.tokenizer, Counting()
    texts = [" ".join(f"word{i}" for i in range(start, start + 2_000)) for start in range(0, 240_000, 2_000)]
    assert own.encode(texts) == own.encode(texts)
    assert len(asked) == len(set(asked))
