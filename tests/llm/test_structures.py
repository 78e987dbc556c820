"""Mixes, conversation tries and manifests against brute-force versions on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crease.llm import manifest, mixing, prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_by_weight(sizes, most):
    """Targets as they are defined: share by weight, stop at the limit, share what is left over again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        open_weight = sum(weight[name] for name in names if name not in full)
        left = total - sum(most * sizes[name] for name in full)
        target = {name: most * sizes[name] if name in full else left * weight[name] / open_weight for name in names}
        above = {name for name in names if target[name] > most * sizes[name] * (1 + 1e-12)}
        if not above:
            return target
        full |= above


def made_up_documents(pick, n):
    """Sources of very different sizes; null and empty texts, a repeated row and a repeated key."""
    sources = ["a", "b", "ü", None, "tiny", "B"]
    text = lambda size: None if size == 0 else " \t".join(pick.choices(["one", "zwei", "3"], k=size))
    rows = [(i, pick.choices(sources, [90, 20, 9, 20, 1, 20])[0], text(pick.choice([0, 1, 5, 80, 400])), "x") for i in range(n)]
    return [*rows, rows[0], (rows[1][0], "a", "another text", "x"), (-1, "a", "", "x"), (None, "a", "no key", "x")]


def test_mix_meets_its_targets(spark):
    rows = made_up_documents(random.Random(1), 300)
    documents = spark.createDataFrame(rows, "id int, origin string, text string, size string")
    mix = mixing.mix(documents, "id", "origin", "text", block_words=10, shard_blocks=64)
    taken = mix.taken().collect()
    sizes = Counter()
    for _, source, text, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    wanted = shared_by_weight(sizes, 3)
    assert sorted(((r.key, r.source, r["size"]) for r in taken), key=str) == sorted(((i, s, len(WORD.findall(t or ""))) for i, s, t, _ in rows), key=str)
    got = Counter()
    for row in taken:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(wanted[row.source])
        assert 0 <= row.taken <= 3 * row["size"]
        got[row.source] += row.taken
    assert all(abs(got[source] - wanted[source]) <= 20 for source in sizes)

    # Slots are gapless, each holds up to ten words of one source, and shards get sources in different shares.
    slots = defaultdict(dict)
    for row in mix.pieces().groupBy("shard", "slot", "number").agg(F.sum(F.col("stop") - F.col("start")).alias("n")).collect():
        assert row.slot not in slots[row.shard] and row.n <= 10
        slots[row.shard][row.slot] = row.number
    assert sorted(slots) == list(range(len(slots))) and all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert {len(held) for shard, held in slots.items() if shard < len(slots) - 1} == {64}
    assert len({slots[shard].values().__str__() for shard in slots}) > 1
    again = mixing.mix(documents.repartition(5), "id", "origin", "text", block_words=10, shard_blocks=64)
    assert sorted(map(str, again.taken().collect())) == sorted(map(str, taken))
    assert sorted(map(str, again.slots.collect())) == sorted(map(str, mix.slots.collect()))


def test_mix_without_words(spark):
    documents = spark.createDataFrame([(1, "a", None), (2, None, " ")], "id int, source string, text string")
    assert [(r.target, r.taken) for r in mixing.mix(documents, "id", "source", "text").taken().collect()] == [(0, 0), (0, 0)]
    assert mixing.mix(documents.limit(0), "id", "source", "text").taken().count() == 0


def brute_trie(conversations):
    members = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    rows = set()
    for node, held in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [a for a in below if not any(len(b) == len(a) + 1 and b[: len(a)] == a for b in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(number) for number in sorted(held) if len(conversations[number]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(held), len(node), parent, len(held), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [3, 40, 1 << 18])
def test_trie_of_conversations(spark, shard_turns):
    """Chat turns made up for the test; many conversations are equal or continue others, one is long."""
    pick = random.Random(2)
    say = lambda: (pick.choice(["user", "bot"]), pick.choice(["", "é", "hello", "bye bye"]))
    conversations = {i: [say() for _ in range(pick.choice([1, 2, 3, 6]))] for i in range(80)}
    conversations |= {100 + i: conversations[7] for i in range(40)} | {200: [say() for _ in range(150)], 201: [("", "")], 10**12: [("user", "é")]}
    turns = [(number, at or None, role or None, text or None, 0) for number, said in conversations.items() for at, (role, text) in enumerate(said)]
    rows = spark.createDataFrame([*turns, (None, 1, "user", "x", 0)], "c long, t int, r string, x string, path int")
    paths = prefix_trie.conversation_paths(rows, "c", "t", "r", "x")
    conversations[300] = []
    nodes = prefix_trie.prefix_trie(paths.union(spark.createDataFrame([(300, b"")], "c long, path binary")), shard_turns)
    order = ["conversation", "depth", "parent_conversation", "n_conversations", "n_children", "n_leaves", "saved_bytes", "ends"]
    found = [tuple(row) for row in nodes.select(order).collect()]
    wanted = brute_trie(conversations)
    assert len(found) == len(wanted) and set(found) == wanted
    assert prefix_trie.prefix_trie(paths.limit(0)).count() == 0


def brute_roots(leaves, fan_out):
    """The root over some hashes, and for each the runs that it and its parents stand in."""
    ways = [[] for _ in leaves]
    row, at = list(leaves), list(range(len(leaves)))
    while len(row) > 1:
        for i, place in enumerate(at):
            first = place - place % fan_out
            ways[i].append((row[first:place], row[place + 1 : first + fan_out]))
        row = [sha256("".join(row[i : i + fan_out]).encode()).hexdigest() for i in range(0, len(row), fan_out)]
        at = [place // fan_out for place in at]
    return row[0], ways


@pytest.mark.parametrize("fan_out,levels", [(2, 1), (2, 3), (3, 2), (2, 10)])
def test_manifest_and_replacements(spark, fan_out, levels):
    pick = random.Random(3)
    rows = [(i, pick.choice(["en", "en", "en", "de", "ü", None]), pick.choice([None, "", "text", "é"])) for i in range(90)]
    rows += [(None, "en", "x"), (5, "en", "again"), (200, "alone", None), rows[3]]
    table = spark.createDataFrame(rows, "id int, lang string, text string")
    hashed = table.withColumn("leaf", manifest.row_hash(["id", "lang", "text"])).withColumn(
        "now", F.when(F.col("id") % 4 == 0, manifest.row_hash(["id", F.lit("changed"), "text"]))
    )
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda *values: sha256("".join(map(value, values)).encode()).hexdigest()
    groups = defaultdict(list)
    for i, lang, text in rows:
        new = digest(i, "changed", text) if i is not None and i % 4 == 0 else None
        groups[lang].append(((i is not None, i or 0), digest(i, lang, text), new or "", i))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    inner = {name: brute_roots([leaf for _, leaf, _, _ in sorted(groups[name], key=lambda r: r[:3])], fan_out) for name in names}
    root, outer = brute_roots([inner[name][0] for name in names], fan_out)
    wanted = []
    for number, name in enumerate(names):
        for (_, leaf, new, i), way in zip(sorted(groups[name], key=lambda r: r[:3]), inner[name][1]):
            node = new or leaf
            for before, after in way + outer[number]:
                node = sha256("".join([*before, node, *after]).encode()).hexdigest()
            wanted.append((i, leaf, inner[name][0], root, "".join("".join(b + a) for b, a in way + outer[number]), node))
            assert (node == root) == (not new)
    got = manifest.manifest(hashed, "lang", "id", "leaf", "now", fan_out=fan_out, block_levels=levels)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)
    assert manifest.manifest(hashed.limit(0), "lang", "id", "leaf", "now").count() == 0
