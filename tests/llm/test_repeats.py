"""Repeated passages against a plain search over all windows, and the suffix sorter against sorting."""

import random

import pytest
from pyspark.sql import functions as F

from metricwatch.llm import byte_repeats, suffix_sort, word_repeats
from tests.llm.rows import TEXTS, documents


def kept_items(texts, split, window):
    """Items that no earlier equal window covers, by text."""
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        items = split((texts[doc_id] or "").encode())
        gone = [False] * len(items)
        for i in range(len(items) - window + 1):
            here = tuple(items[i:i + window])
            if here in seen:
                gone[i:i + window] = [True] * window
            seen.add(here)
        kept[doc_id] = [x for x, g in zip(items, gone) if not g]
    return kept


def test_repeated_words_match_a_plain_search(spark):
    want = kept_items(TEXTS, bytes.split, word_repeats.WINDOW)
    got = {r.doc_id: r for r in word_repeats.without_repeats(documents(spark)).collect()}
    assert {k: r.kept.encode() for k, r in got.items()} == {k: b" ".join(v) for k, v in want.items()}
    assert got[3].n_removed == got[3].n_words > 0


def test_repeated_bytes_match_a_plain_search(spark):
    want = kept_items(TEXTS, list, byte_repeats.WINDOW)
    got = {r.doc_id: bytes(r.kept) for r in byte_repeats.without_repeats(documents(spark)).collect()}
    assert got == {k: bytes(v) for k, v in want.items()}


def test_surroundings_of_a_common_line_are_spread(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats, "FREQUENT", 20)
    monkeypatch.setattr(byte_repeats, "SAMPLED", 1)
    rng = random.Random(4)
    around = ["".join(rng.choices("abcdefgh ", k=90)) for _ in range(80)]
    line = "All rights reserved. This line of ninety bytes stands in every document of the collection."[:90]
    # Every tenth document shares more than the line with the one before.
    texts = {i: around[i - (i % 10 == 9)] + line + around[-1 - i + (i % 20 == 19)] for i in range(40)}
    docs = documents(spark, texts)
    binary = docs.selectExpr("doc_id", "cast(text as binary) AS text")
    frequent = byte_repeats.frequent_marks(binary)
    near = binary.join(byte_repeats.repeated_places(byte_repeats.marks_of(binary), F.col("place")), "doc_id")
    rows = byte_repeats.stretches_to_compare(near, frequent).where("piece IS NOT NULL").groupBy("mark").count()
    assert frequent and rows.agg(F.max("count")).first()[0] < 20
    want = kept_items(texts, list, byte_repeats.WINDOW)
    got = {r.doc_id: bytes(r.kept) for r in byte_repeats.without_repeats(docs).collect()}
    assert got == {k: bytes(v) for k, v in want.items()} and any(len(got[i]) < len(texts[i]) for i in texts)


@pytest.mark.parametrize("module", [word_repeats, byte_repeats])
def test_empty_table_and_repeated_rows(spark, module):
    docs = documents(spark)
    assert module.without_repeats(docs.where("doc_id < 0")).count() == 0
    twice = module.without_repeats(docs.unionByName(docs.where("doc_id = 1"))).where("doc_id = 1").collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].n_removed == 0


def test_cut_texts_keep_rows_and_columns(spark):
    docs = documents(spark)
    cut = byte_repeats.cut_repeats(docs)
    assert cut.schema.names == docs.schema.names
    rows = {r.doc_id: r for r in cut.collect()}
    assert len(rows) == len(TEXTS) and rows[1].text == TEXTS[1] and rows[3].text == "" and rows[3].n_chars == 0


def test_only_cut_characters_are_dropped(spark):
    # Made-up text with replacement characters.  The passage is repeated from the last byte of one character to the first of another.
    passage = "".join(random.Random(2).choices("abcdefgh", k=120))
    texts = {1: f"\ufffd one \u00e9{passage}\u00e9", 2: f"\ufffd two \u00a9{passage}\u00e8 \ufffd", 3: "three \ufffd"}
    got = {r.doc_id: r.text for r in byte_repeats.cut_repeats(documents(spark, texts)).collect()}
    assert got == {1: texts[1], 2: "\ufffd two  \ufffd", 3: texts[3]}


@pytest.mark.parametrize("in_memory", [3, 1000])
def test_suffixes_are_sorted_with_their_shared_prefixes(monkeypatch, in_memory):
    monkeypatch.setattr(suffix_sort, "BLOCK", 2)
    rng = random.Random(in_memory)
    for _ in range(400):
        text = [rng.choice([1, 1, 2, 3]) for _ in range(rng.randint(0, 40))] + [0]
        got = list(suffix_sort.sorted_suffixes(text, 5, in_memory))
        assert [at for at, _ in got] == sorted(range(len(text) - 1), key=lambda i: text[i:], reverse=True)
        for (a, _), (b, shared) in zip(got, got[1:]):
            same = [x == y for x, y in zip(text[a:], text[b:])] + [False]
            assert shared == min(5, same.index(False))
