"""Token counts, encoding and decoding against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm import byte_bpe, pretokens, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "'re", "'ll", " ", "  ", "\n", "\t", "1", "²", "é", "!", "?", "　", "\x1c", "the", "漢", "😀", "<|endoftext|>", "Word"]


def made_texts(n: int) -> list[str | None]:
    """Random texts made up for the test, with null, empty, repeated and very long ones."""
    pick = random.Random(1)
    texts = ["".join(pick.choices(PARTS, k=pick.randrange(25))) for _ in range(n)]
    return [None, "", "", *texts, texts[0], "ab" * 50_000, "word " * 50_000]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_tokenizer(spark, folder):
    ranks, special = token_counts.read_tokenizer(f"{folder}/byte_bpe_50k.json")
    count = token_counts.token_counter(spark, ranks, special)
    texts = made_texts(2000)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = dict(rows.select("id", count("text")).collect())
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    wanted = tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert got == {i: len(encoding) for i, encoding in enumerate(wanted)}
    assert rows.limit(0).select(count("text")).count() == 0


def test_dropping_transitions_changes_no_count(folder):
    ranks, _ = token_counts.read_tokenizer(f"{folder}/byte_bpe_50k.json")
    words = [word.encode() for word in "unbelievable misunderstandings of internationalisation".split()] * 3
    small, large = (token_counts.CountingTransducer(ranks, most) for most in (5, 1 << 17))
    assert [small.count(word) for word in words] == [len(byte_bpe.merge(word, ranks)) for word in words]
    assert [large.count(word) for word in words] == [small.count(word) for word in words]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, folder):
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_texts(2000)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    tokens = rows.select("id", byte_bpe.encoder(spark, ranks)("text").alias("tokens"))
    decoded = tokens.select("id", "tokens.*", byte_bpe.decoder(spark, ranks)("tokens").alias("back"))
    for row in decoded.collect():
        text = texts[row.id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        assert row.offsets[:1] == [0][: len(row.ids)] and row.offsets == sorted(row.offsets)
    both = rows.select("id", byte_bpe.round_trip(spark, ranks)("text").alias("both")).select("id", "both.*")
    assert both.exceptAll(decoded.select("id", "ids", "back")).count() == 0
    nothing = tokens.select(F.lit(None).cast("struct<ids:array<int>,offsets:array<int>>").alias("tokens"))
    assert nothing.select(byte_bpe.decoder(spark, ranks)("tokens")).first()[0] is None


def test_states_do_not_depend_on_the_block_length():
    pick = random.Random(2)
    import numpy as np

    symbols = np.array(pick.choices([0, 1, 2, 3, 8], k=5000), np.uint8)
    assert (pretokens.states_before(symbols, 7) == pretokens.states_before(symbols, 5000)).all()
