"""Ids and decoded texts against the tokenizer library itself."""

import os
import random

import numpy as np
import pytest

from tidemark.llm.bpe import WordEncoder, encode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_the_library(path):
    words, rng = WordEncoder(path, keep=1000), random.Random(7)
    # Made-up pieces: word parts, special tokens spelt out, odd white space, signs that Unicode versions class differently.
    pieces = ["th", "the", "ing", "aaa", "<|endoftext|>", "<|start", " ", "\n", "'s", "'", "É", "é", "՘", "\U00010940", "ß", "İ", "Σ", "你好", "👍", "12", "\x00", "\x1c", "!!", "</w>"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["".join(rng.choices("abehinrst", k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(0x20, 0x3000), rng.randrange(0x10000, 0x20000)])) for _ in range(8)) for _ in range(3000)]
    for text, want in zip(texts, words.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == want.ids, text
    assert len(words) <= 1000


def test_every_row_comes_back_with_its_decoded_text(spark, path):
    long = "ab" * 200_000
    rows = [(1, "Hello  World's", "x"), (1, "Hello  World's", "x"), (2, None, "x"), (3, "", None), (None, " \n ", "x"), (4, long, "x")]
    got = encode(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3), path).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in got if r.doc_id != 4) == [(0, ""), (1, "hello</w> world</w> 's</w>"), (1, "hello</w> world</w> 's</w>"), (2, ""), (3, "")]
    one = next(r for r in got if r.doc_id == 4)
    assert one.decoded.replace(" ", "") == long + "</w>"
    assert encode(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
