"""Filters and searches over documents against brute-force versions on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crease.llm import chat_format, decontamination, near_duplicates, quality, queries, secret_scan, sharding, toxicity, vector_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows_hit(text, items, window):
    """Words inside windows and the items' keys, by comparing every stretch."""
    held = defaultdict(set)
    for key, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if size else []:
            held[tuple(item[i : i + size])].add(key)
    text = words(text)
    hit, keys = set(), set()
    for size in {len(stretch) for stretch in held}:
        for i in range(len(text) - size + 1):
            if found := held.get(tuple(text[i : i + size])):
                keys |= found
                hit |= set(range(i, i + size))
    return len(hit), sorted(keys)


def test_benchmark_windows(spark):
    pick = random.Random(3)
    some = lambda n: " ".join(pick.choices(["A", "b", "é1"], k=n))
    items = [(str(i), some(pick.randrange(9))) for i in range(5)] + [("5", None)]
    texts = [None, "", *(some(pick.randrange(40)) + "!" for _ in range(100))]
    benchmark = decontamination.Benchmark(spark.createDataFrame(items, "k string, t string"), "k", "t", window=6)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = decontamination.find_leaks(rows, "id", "text", benchmark).collect()
    assert sorted(row.id for row in found) == list(range(len(texts)))
    for row in found:
        assert row.n_words == len(words(texts[row.id]))
        assert (row.n_hit, row["items"]) == windows_hit(texts[row.id], items, 6)
        inside = sum(len(words(texts[row.id][span.start : span.stop])) for span in row.spans)
        assert inside == row.n_hit


def test_benchmark_in_many_parts(spark):
    """Made-up items that share windows lie in different parts; texts meet them all."""
    pick = random.Random(7)
    some = lambda n: " ".join(pick.choices("abcdefgh", k=n))
    items = [(str(i), f"{some(pick.randrange(40))} a b c d e f") for i in range(40)]
    texts = [f"{some(20)} {pick.choice(items)[1][-pick.randrange(9, 30):]} {some(20)}" for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    table = spark.createDataFrame(items, "k string, t string")
    parts = decontamination.Benchmark(table, "k", "t", window=5, part_bytes=200)
    assert parts.pieces.select("part").distinct().count() > 5
    found = decontamination.find_leaks(rows, "id", "text", parts).collect()
    assert len(found) == 40 and all((row.n_hit, row["items"]) == windows_hit(texts[row.id], items, 5) for row in found)
    whole = decontamination.Benchmark(table, "k", "t", window=5)
    cut = [decontamination.remove_leaks(rows, "text", benchmark, 0.9).orderBy("id").collect() for benchmark in (parts, whole)]
    assert cut[0] == cut[1] != [] and all(windows_hit(row.text, items, 5)[0] == 0 for row in cut[0])


def test_few_texts_are_suspected_by_chance(spark):
    """Made-up items and texts of the same words in random order; suspects are stored and shuffled, so they have to be few."""
    pick = random.Random(10)
    some = lambda n: " ".join(pick.choices([f"w{i}" for i in range(500)], k=n))
    benchmark = decontamination.Benchmark(spark.createDataFrame([(i, some(60)) for i in range(100)], "k int, t string"), "k", "t")
    rows = spark.createDataFrame([(some(500),) for _ in range(400)], "text string")
    assert rows.where(F.size(benchmark.suspicion()("text")["likely"]) > 0).count() <= 12


def test_removing_benchmark_passages(spark):
    item = " ".join(f"w{i}" for i in range(12))
    clean = "nothing to see " * 5
    rows = [(1, clean), (2, f"{clean}{item}. {clean}"), (3, item), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "keep int, text string")
    benchmark = decontamination.Benchmark(spark.createDataFrame([(1, item)], "k int, t string"), "k", "t")
    got = dict(decontamination.remove_leaks(docs, "text", benchmark).collect())
    assert got == {1: clean, 2: f"{clean}. {clean}", 4: None, 5: ""}
    assert decontamination.find_leaks(docs.limit(0), "keep", "text", benchmark).count() == 0
    nothing = decontamination.Benchmark(spark.createDataFrame([], "k int, t string"), "k", "t")
    assert decontamination.find_leaks(docs, "keep", "text", nothing).where("n_hit = 0").count() == 5


def test_long_items_come_in_pieces(spark, monkeypatch):
    """Each window of a long item lies in one of its pieces; a repeated item has two names."""
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 7)
    item = " ".join(f"w{i % 23}" for i in range(100))
    rows = spark.createDataFrame([(i, f"x {' '.join(item.split()[i : i + 12])} y") for i in range(88)], "id int, text string")
    benchmark = decontamination.Benchmark(spark.createDataFrame([("a", item), ("b", item)], "k string, t string"), "k", "t")
    found = decontamination.find_leaks(rows, "id", "text", benchmark).collect()
    assert len(found) == 88 and all((row.n_words, row.n_hit, row["items"]) == (14, 12, ["a", "b"]) for row in found)


def brute_groups(prints, bits):
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin((a ^ b) & (2**64 - 1)).count("1") <= bits:
                    group[i] = min(group[i], group[j])
    return group


def test_near_duplicates_meet_in_some_shard(spark):
    pick = random.Random(4)
    base = [[pick.choice("abcdefgh") * 3 + str(pick.randrange(50)) for _ in range(80)] for _ in range(12)]
    texts = [None, "", "One"]
    for text in base:
        for _ in range(5):
            text = list(text)
            text[pick.randrange(80)] = "changed"
            texts.append(" ".join(text))
    texts += texts[-2:]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, component string")
    got = near_duplicates.group_near_duplicates(rows, "id", "text", 3, 4, shard_rows=4).collect()
    prints = [near_duplicates.fingerprint((t or "").encode(), 3) for t in texts]
    assert sorted((r.id, r["component"]) for r in got) == list(enumerate(brute_groups(prints, 4)))
    kept = near_duplicates.drop_near_duplicates(rows, "id", "text", 3, 4)
    assert kept.columns == rows.columns
    assert sorted(r.id for r in kept.collect()) == sorted(set(brute_groups(prints, 4)))
    assert near_duplicates.group_near_duplicates(rows.limit(0), "id", "text", 3, 4).count() == 0


def test_repeated_keys_lose_only_copies(spark):
    one, two, three = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(1, one), (1, one), (2, one), (2, two), (3, three), (3, two), (4, three), (None, one), (None, one)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "id int, text string"), "id", "text", 3, 2)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (2, two), (3, three), (None, one), (None, one)], key=str)


def test_repeated_keys_tie_no_groups_together(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = spark.createDataFrame([(3, one), (5, one), (5, two), (7, two), (7, two)], "id int, text string")
    found = near_duplicates.group_near_duplicates(rows, "id", "text", 3, 2).select("id", "component").collect()
    assert sorted(map(tuple, found)) == [(3, 3), (5, 3), (5, 5), (7, 5), (7, 5)]


def test_dense_groups_are_split_into_blocks_that_meet(spark, monkeypatch):
    points = np.arange(64, dtype=np.int64)  # chains of neighbours over six bits
    assert (near_duplicates.link_close(points, 1) == 0).all()
    monkeypatch.setattr(near_duplicates, "BLOCK_SHARDS", 2)
    apart = [number | tag << 40 for tag in (0, 0b1111, 0b11110000) for number in range(64)]
    rows = spark.createDataFrame([(number, number) for number in apart], "key long, print long")
    found = near_duplicates._named_groups(rows, 1, shard_rows=4).collect()
    assert {row.print: row.component for row in found} == {number: number >> 40 << 40 for number in apart}


def test_fingerprints_against_single_bits():
    """Each bit is set where more than half of the shingles' hashes have it."""
    pick = random.Random(9)
    for n in (1, 2, 3, 4, 30):
        said = pick.choices(["One", "two", "Ärger", "x"], k=n)
        lower = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in said]
        grams = [" ".join(lower[i : i + 3]) for i in range(max(1, n - 2))]
        hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_duplicates.fingerprint("\t".join(said).encode(), 3) % 2**64 == wanted


def test_secrets(spark):
    """Credentials made up for the test."""
    texts = {
        1: 'é token = "abcdef12" x', 2: "PASSWORD: short", 3: f"AKIA{'A1' * 8} {'0123456789abcdef' * 2}", 4: None, 5: "",
        6: "see 9233A8ECF7C5B09FE5949719B6B82BC439E9329B there", 7: "/usr/lib/python3/dist-packages/numpy/core",
        8: "secret=token:abcdefgh",
    }
    rows = spark.createDataFrame(list(texts.items()), "id int, text string")
    found = rows.select("id", secret_scan.secret_spans("text").alias("s")).collect()
    assert {r.id: [(s.kind, s.start, s.stop) for s in r.s] for r in found} == {
        1: [("assign", 2, 19)], 2: [], 3: [("access", 0, 20), ("hex", 21, 53)], 4: [], 5: [], 6: [("random", 4, 44)], 7: [], 8: [],
    }
    masked = dict(secret_scan.redact(rows, "text").collect())
    assert masked[1] == 'é [secret]" x' and masked[3] == "[secret] [secret]" and masked[4] is None and masked[7] == texts[7]


def test_random_keys_of_every_encoding(spark):
    """Keys made up for the test, alone in a text and among ordinary names."""
    pick = random.Random(8)
    names = " ".join(f"/usr/lib/python3/dist-packages/module{i}/core" for i in range(9))
    keys = [(k, "".join(pick.choices(letters, k=32)), rest) for k, letters in enumerate(secret_scan.ALPHABETS) for rest in ("", names) for _ in range(40)]
    rows = spark.createDataFrame([(k, rest, f"{key} {rest}") for k, key, rest in keys], "k int, rest string, text string")
    found = rows.select("k", "rest", F.size(secret_scan.secret_spans("text")).alias("n"))
    shares = found.groupBy("k", "rest").agg(F.avg((F.col("n") == 1).cast("int")).alias("share")).collect()
    assert len(shares) == 12 and all(row.share >= 0.9 for row in shares), shares


def test_longest_conversations_are_rendered(spark):
    """Chat turns made up for the test."""
    turns = [
        (1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"),
        (3, 1, "assistant", "hello"), (3, 1, "assistant", "hello"), (4, 0, "user", "bye"), (5, 0, None, None),
    ]
    rows = spark.createDataFrame(turns, "c int, t int, r string, x string")
    got = {r.c: (r.n_turns, r.formatted) for r in chat_format.render(rows, "c", "t", "r", "x", "{role}:{text};").collect()}
    assert got == {2: (2, "user:hi;assistant:hello;"), 4: (1, "user:bye;"), 5: (1, ":;")}
    assert chat_format.render(rows.limit(0), "c", "t", "r", "x").count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 17, 1000])
def test_shards_are_even_and_gapless(spark, n):
    rows = spark.range(n).selectExpr("id % 700 AS id", "CASE WHEN id % 3 = 0 THEN id % 700 END AS other")
    placed = sharding.assign_shards(rows, 4).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert sum(map(len, slots.values())) == n
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(map(len, slots.values()), default=0) - min((len(slots[s]) for s in range(4)), default=0) <= 1
    assert sorted(placed, key=str) == sorted(sharding.assign_shards(rows.repartition(3), 4).collect(), key=str)


def test_best_inner_products(spark):
    pick = random.Random(5)
    choices = [[1.0, 2.0], [1e9, 3e8], [-1e12, 7.0], [1.7e308, -1e306], [0.0, 0.0], None, [math.nan, 1.0], [math.inf, 1.0], [1.0], [None, 2.0], []]
    vectors = [(i, pick.choice([*choices, [pick.random(), pick.random()]])) for i in range(60)]
    usable = {i: [math.floor(1024 * Fraction(x)) for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    wanted = set()
    for q in (i for i in usable if i % 5 == 0):
        held = lambda score: max(-(2**63) + 1, min(2**63 - 1, score))
        scores = [(-held(sum(a * b for a, b in zip(usable[q], v))), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        wanted |= {(q, rank, i, -cost) for rank, (cost, i) in enumerate(sorted(scores)[:3], 1)}
    rows = spark.createDataFrame(vectors, "id long, v array<double>")
    for tile_values in (8, 1000):
        found = vector_search.top_k(rows, rows.where("id % 5 = 0"), "id", "v", 3, tile_values)
        assert {tuple(r) for r in found.collect()} == wanted


def test_repeated_ids_get_the_same_lists_in_any_tiles(spark):
    vectors = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 1.0]), (3, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [0.0, 0.0])]
    rows = spark.createDataFrame(vectors, "id long, v array<double>")
    wanted = [(1, 1, 2, 3), (1, 1, 3, 2), (1, 2, 3, 1), (1, 2, 3, 2), (1, 3, 2, 1), (1, 3, 3, 1)]
    for tile_values in (2, 4, 1000):
        found = vector_search.top_k(rows, rows.where("id = 1"), "id", "v", 3, tile_values).collect()
        assert sorted((r.query, r["rank"], r.id, r.score // 1024**2) for r in found) == wanted


def test_classifiers_learn_and_take_odd_rows(spark):
    """Texts made up for the test: a rare word marks toxic ones, shouting bad ones."""
    pick = random.Random(6)
    plain = lambda: " ".join(pick.choices(["river", "stone", "cloud", "meadow", "window"], k=30)) + "."
    texts = [plain() + (" dreadfulness" if i % 4 == 0 else "") for i in range(200)]
    rows = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "id int, text string")
    model = toxicity.fit(rows, "id", "text", rows.where("id % 4 = 0 AND id < 100"), rows.where("id BETWEEN 100 AND 199"), 0.25)
    scores = dict(rows.select("id", toxicity.scorer(spark, model)("text")).collect())
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(100, 200)) and scores[900] == scores[901] < 0.5
    none = toxicity.fit(rows, "id", "text", rows.limit(0), rows, 0.25)
    assert rows.select(toxicity.scorer(spark, none)("text").alias("s")).where("abs(s - 0.25) < 1e-9").count() == 202

    # "harbour" is in every toxic text and most others, but in none of the ten others that are fitted.
    fitted = {row.id for row in rows.where("id BETWEEN 100 AND 199").orderBy(F.xxhash64("id")).limit(10).collect()}
    common = spark.createDataFrame([(i, t if i in fitted else f"{t} harbour") for i, t in enumerate(texts)], "id int, text string")
    toxic, others = common.where("id % 4 = 0 AND id < 100"), common.where("id BETWEEN 100 AND 199")
    model = toxicity.fit(common, "id", "text", toxic, others, 0.25, most_texts=10)
    assert "dreadfulness" in model and "harbour" not in model

    labelled = rows.selectExpr("id AS doc_id", "CAST(id % 4 = 0 AND id < 900 AS INT) AS toxic")
    model = queries.toxicity_model(rows.withColumnRenamed("id", "doc_id"), labelled)
    scores = dict(rows.select("id", toxicity.scorer(spark, model)("text")).collect())
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200))

    shouted = spark.createDataFrame([(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t) for i, t in enumerate(texts)], "id int, text string")
    labels = shouted.where("id < 100").selectExpr("id", "CAST(id % 3 <> 0 AS INT) AS label")
    score = quality.scorer(spark, quality.fit(shouted, "id", "text", labels))
    assert all((s >= 0.5) == (i % 3 != 0) for i, s in shouted.select("id", score("text")).collect())
    unlabelled = quality.scorer(spark, quality.fit(shouted, "id", "text", labels.limit(0)))
    assert shouted.select(unlabelled("text").alias("s")).where("s = 1").count() == 200
