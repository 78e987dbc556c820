"""Every column of the queries over a folder of tables, against plain Python on small made-up tables.

The documents, benchmark items and credentials in them are made up for the test;
among them are null, empty, repeated and long texts.
"""

from __future__ import annotations

import os
import random
from hashlib import sha256
from math import floor
from zlib import crc32

import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from crease.llm import byte_bpe, near_duplicates, queries
from tests.llm.test_documents import brute_groups, windows_hit, words
from tests.llm.test_secrets import named_spans
from tests.llm.test_tokens import PATTERN

ITEM = "which of these seven rivers flows north through the old harbour town at night"
KEY = "0123456789abcdef0123456789abcdef"


def digest(values, sep=",") -> str:
    return sha256(sep.join(map(str, values)).encode()).hexdigest()


def held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(31)
    letters = "abcdefghijklmnoprstuvwz"
    known = ["".join(pick.choices(letters, k=pick.randrange(2, 9))) for _ in range(400)]
    plain = lambda n: " ".join(pick.choices(known, k=n)).capitalize() + "."
    found: dict[int, str | None] = {i: "\n".join(plain(12) for _ in range(5)) for i in range(1, 121)}
    for i in range(3, 121, 4):
        found[i] = plain(3) + " Buy!!" * 40 + " $$$ ### " * 10
    found |= {200: None, 201: "", 202: " \n", 203: "Ünïcode 漢字 <|endoftext|> 'll", 204: plain(9000)}
    found |= {205: found[1], 206: found[2] + "\n" + found[2], 207: found[2] + "\n" + found[2]}
    found |= {208: f"{found[4]} {ITEM.upper()}! {found[5]}", 209: f"{found[6]}\nsecret = '{KEY}' {found[8]}"}
    return found


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    pick = random.Random(32)
    sources = {i: pick.choice(["web", "books", None]) for i in texts}
    documents = [(i, text, "en", sources[i], len(text or "")) for i, text in texts.items()]
    labels = [(i, int(i % 4 != 3), int(i % 4 == 1)) for i in range(1, 121)]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", ITEM), ("q2", "Stone"), ("q3", None), ("q10", ITEM)], "item_id string, text string"),
        "embeddings": ([(i, [pick.uniform(-1, 1) for _ in range(4)]) for i in range(250)], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder


def by_document(query, spark, folder) -> dict[int, tuple]:
    rows = query(spark, folder).collect()
    found = {row.doc_id: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_token_counts(spark, tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n = {i: len(tokenizer.encode(text or "", add_special_tokens=False)) for i, text in texts.items()}
    wanted = {i: (len((text or "").encode()), n[i], n[i] > 1024) for i, text in texts.items()}
    assert by_document(queries.document_token_counts, spark, tables) == wanted


def test_tokens(spark, tables, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(text or "") for i, text in texts.items()}
    wanted = {i: (len(ids[i]), digest(ids[i]), digest([text or ""])) for i, text in texts.items()}
    assert by_document(queries.document_tokens, spark, tables) == wanted


def test_leaks(spark, tables, texts):
    wanted = {}
    for i, text in texts.items():
        n_hit, items = windows_hit(text, [("q1", ITEM), ("q2", "Stone"), ("q10", ITEM)], 10)
        wanted[i] = len(words(text)), n_hit, len(items), digest(items), n_hit > 0
    assert wanted[208][1:3] == (14, 2)
    assert by_document(queries.document_leaks, spark, tables) == wanted


def test_groups(spark, tables, texts):
    prints = [near_duplicates.fingerprint((text or "").encode(), 3) for text in texts.values()]
    ids = list(texts)
    wanted = {i: (f"{p % 2**64:016x}", ids[g]) for i, p, g in zip(ids, prints, brute_groups(prints, 2))}
    assert wanted[205][1] == 1 and wanted[207][1] == wanted[206][1] and wanted[202][1] == 200
    assert by_document(queries.document_groups, spark, tables) == wanted


def test_secrets_by_kind(spark, tables, texts):
    for i, row in by_document(queries.document_secrets, spark, tables).items():
        named = [(kind, start, stop) for start, _, stop, kind in named_spans(texts[i] or "")]
        assert row[:3] == tuple(sum(kind == k for k, *_ in named) for kind in ("assign", "access", "hex"))
        listed = [f"{kind}:{start}:{stop}" for kind, start, stop in named]
        assert row[3] == digest(listed) and [s for s in row[4].split(",") if s and not s.startswith("random")] == listed


def test_shards(spark, tables, texts):
    found = by_document(queries.document_shards, spark, tables)
    slots = [[] for _ in range(16)]
    for i, (size, checksum, law, shard, slot, grown) in found.items():
        data = (texts[i] or "").encode()
        assert (size, checksum, law, grown) == (len(data) + 1, crc32(data), "rows", None)
        slots[shard].append(slot)
    assert found.keys() == texts.keys() and all(sorted(held) == list(range(len(held))) for held in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.mark.parametrize(("query", "border"), [(queries.document_quality, 0.3), (queries.document_toxicity, 0.5)])
def test_scores(spark, tables, texts, query, border):
    found = by_document(query, spark, tables)
    assert found.keys() == texts.keys()
    assert all(held == held_out(i) and 0 <= score <= 1 and predicted == (score >= border) for i, (held, score, predicted) in found.items())
    if query is queries.document_quality:
        assert all(found[i][2] == (i % 4 != 3) for i in range(1, 121) if held_out(i))


def test_vectors(spark, tables):
    vectors = {row.vec_id: [floor(1024 * x) for x in row.embedding] for row in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    score = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    best = {q: sorted((-score(q, i), i) for i in vectors if i != q)[:10] for q in (0, 100, 200)}
    wanted = [(q, rank, i, -cost) for q, found in best.items() for rank, (cost, i) in enumerate(found, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, tables).collect())) == wanted


@pytest.mark.parametrize("query", [
    queries.document_token_counts, queries.document_tokens, queries.document_leaks, queries.document_groups, queries.document_secrets,
    queries.document_shards, queries.document_quality, queries.document_toxicity, queries.nearest_vectors, queries.mixed_documents, corpus_pipeline.run,
])
def test_empty_tables(spark, tables, query):
    assert query(spark, f"{tables}/empty").count() == 0


def test_pipeline(spark, tables, texts):
    """Bad texts and copies go, the benchmark's passage and the secret are cut out, all else stays as it was."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {row.doc_id: library.decode(row.ids) for row in corpus_pipeline.run(spark, tables).collect()}
    plain = {i for i in range(1, 121) if i % 4 != 3}
    assert plain <= found.keys() and all(found[i] == texts[i] for i in plain)
    assert not found.keys() & ({205, 207} | {i for i in range(3, 121, 4) if held_out(i)})
    assert ITEM.upper() not in found[208] and texts[4] in found[208] and texts[5] in found[208]
    assert KEY not in found[209] and texts[6] in found[209] and texts[8] in found[209]
