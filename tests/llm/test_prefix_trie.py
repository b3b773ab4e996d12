"""The prefix trie against a plain one, and its running totals and list ranking against loops."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from metricwatch.llm import ordered, prefix_trie
from tests.compare import assert_same_rows

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key_a string"


def plain_trie(turns, ids=()):
    """Rows of the trie by their definition."""
    convs = {i: [] for i in ids}
    for conv, turn, role, text, *_ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, said in convs.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    rows = []
    for node, inside in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in inside if len(convs[c]) == len(node))))
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                     sum(n[:-1] == node for n in members if n), sum(n not in inner for n in subtree),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n), sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("walked", [0, 50_000])
def test_trie_matches_a_plain_one(spark, monkeypatch, walked):
    monkeypatch.setattr(ordered, "WALKED", max(walked, 5))
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 7)
    rng = random.Random(walked)
    # Made-up chats: many share their first turns, one is long, some have no turn number, role or text.
    turns = [(c, t, rng.choice(["user", "user", None]), rng.choice(["a", "é", None]), 0, "x") for c in range(60)
             for t in range(rng.randint(0, 5))]
    turns += [(100, t, "user", "a", 0, "x") for t in range(40)] + [(7, None, "user", "b", 0, "x")] * 2
    ids = [*range(60), 900, 901]
    got = prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(5),
                                  spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long"))
    assert_same_rows([tuple(r) for r in got.collect()], plain_trie(turns, ids))


def test_empty_table_and_a_conversation_without_id(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_trie.prefix_trie(spark.createDataFrame([(None, 1, "user", "a", 0, "x")], SCHEMA)).count() == 0


def test_totals_run_on_over_ranges(spark):
    rng = random.Random(3)
    rows = [("big" if i % 3 else f"g{i % 11}", i, rng.randint(-9, 9)) for i in range(3000)]
    # Without merging of small partitions, the large group lies in several ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "name string, at int, v int").repartition(4)
        got = {r.at: (r.total, r.mixed) for r in ordered.running(df, ["name"], ["at"], {"total": F.col("v")}, {"mixed": F.col("v")}).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total, mixed = {}, {}
    for name, at, v in rows:
        total[name], mixed[name] = total.get(name, 0) + v, mixed.get(name, 0) ^ v
        assert got[at] == (total[name], mixed[name])


def test_long_chains_are_ranked(spark, monkeypatch):
    monkeypatch.setattr(ordered, "WALKED", 20)
    names = random.Random(1).sample(range(10_000), 700)
    links = spark.createDataFrame([(str(a), str(b), 1) for a, b in zip(names, names[1:])] + [(str(names[-1]), None, 1)],
                                  "at string, next string, steps long")
    got = {r["at"]: r.steps for r in ordered.steps_to_end(links).collect()}
    assert got == {str(name): len(names) - i for i, name in enumerate(names)}
