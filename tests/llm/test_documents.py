"""Fingerprints, groups, tokens, languages, toxicity and mixing on small tables."""

import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from metricwatch.llm import bpe, components, language, mixing, simhash, toxicity, winnowing
from tests.llm.rows import TEXTS, documents


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)] + [(7, 7)]
    low = {n: n for n in itertools.chain(*links)}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    found = components.connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in low.items() if n != c}


def test_masks_hide_every_close_difference():
    masks = simhash.covering_masks(2)
    for i, j in itertools.combinations_with_replacement(range(64), 2):
        assert any(not mask & (1 << i | 1 << j) for mask in masks)


@pytest.mark.parametrize("bucket", [0, 64])
def test_near_links_connect_what_is_close(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", bucket)
    rng = random.Random(1)
    codes = {rng.getrandbits(63) for _ in range(30)}
    codes |= {c ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for c in list(codes) for _ in range(3)}
    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "bits long"), 2)
    got = {tuple(sorted(r)) for r in links.select("a", "b").collect()}
    close = {(a, b) for a, b in itertools.combinations(sorted(codes), 2) if (a ^ b).bit_count() <= 2}
    assert got <= close
    assert simple_groups(got, codes) == simple_groups(close, codes)


def simple_groups(links, nodes):
    low = {n: n for n in nodes}
    for _ in range(len(nodes)):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_fingerprints_match_the_definition(spark):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices(["A", "b", "Ünï", "É", "x\x1cy", "c\t", "漢字"], k=rng.randint(0, 12))) for i in range(40)} | TEXTS
    got = {r.doc_id: r.fingerprint for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    for doc_id, text in texts.items():
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[doc_id] == f"{bits:016x}"


def test_near_duplicates_of_odd_rows(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark)).collect()}
    assert set(got) == set(TEXTS)
    assert got[4].fingerprint == "0" * 16 and got[5].component_id == got[6].component_id == got[4].component_id
    assert got[3].component_id == 1 and got[11].component_id == 9
    assert simhash.one_per_group(documents(spark)).columns == documents(spark).columns
    assert simhash.near_duplicates(documents(spark, {})).count() == 0


def test_winnowed_fingerprints_match_the_definition(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice("abc") for _ in range(rng.randint(0, 30))) for i in range(60)} | TEXTS
    docs = documents(spark, texts).withColumn("text", F.coalesce("text", F.lit("")))
    grams = docs.select("doc_id", winnowing.gram_hashes(F.col("text"), 5).alias("grams"), winnowing.winnow(F.col("text")).alias("kept"))
    for row in grams.collect():
        g, want = row.grams, set()
        for start in range(max(1, len(g) - 3) if g else 0):
            part = list(enumerate(g[start:start + 4], start))
            want.add(min(part, key=lambda x: (x[1], -x[0]))[0])
        assert [(k.position, k.hash) for k in row.kept] == [(i, g[i]) for i in sorted(want)]


def test_tokens_match_tiktoken_and_decode(spark):
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                              special_tokens={})
    texts = TEXTS | {20: "it's  2  x\x1c y ▁ <unk> <|endoftext|>\r\n\n z ", 21: " " * 300}
    for row in bpe.encode_texts(documents(spark, texts)).collect():
        assert list(row.ids) == other.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_languages_of_held_out_texts(spark):
    words = {"en": "the cat and the dog sat on a mat with them".split(), "de": "der hund und die katze sitzen auf einer matte".split()}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i in range(80) for lang in [("en", "de")[i % 2]]]
    model = language.train(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(r[0], r[1]) for r in rows[60:]] + [(90, None), (91, "12 ½ !"), (92, "katzen"), (93, "½hund")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(test, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[60:])
    assert got[90].lang_pred == got[91].lang_pred == "und" and got[92].lang_pred == got[93].lang_pred == "de"
    empty = language.train(documents(spark, {}))
    assert {r.lang_pred for r in language.identify_languages(test, empty).collect()} == {"und"}


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choices(["an", "the", "or", "ing", "sh", "re"], k=3)) for _ in range(300)]
    # Made up for the test: these words stand for insults.
    insults = ["grobnik", "slimeface", "dunderhead"]
    make = lambda bad: " ".join(rng.choices(plain, k=40) + (rng.choices(insults, k=3) if bad else []))
    model = toxicity.train([(make(i % 4 == 0), int(i % 4 == 0)) for i in range(400)])
    test = {i: make(i % 2) for i in range(40)} | {50: None, 51: ""}
    got = {r.doc_id: r for r in toxicity.score_texts(documents(spark, test), model).collect()}
    assert np.mean([got[i].predicted == i % 2 for i in range(40)]) > 0.9
    assert got[50].predicted == got[51].predicted == 0 and got[50].score == got[51].score
    assert {r.doc_id for r in toxicity.without_toxic(documents(spark, test), model).collect()} == \
        {i for i, r in got.items() if not r.predicted}
    toxicity.train([])


def test_budgets_are_shared_and_fitted():
    assert mixing.share_out([10, 10, 10], [5, 2, 1], 45) == pytest.approx([20, 50 / 3, 25 / 3])
    rng = random.Random(8)
    for _ in range(200):
        lengths = rng.sample(range(1, 12), rng.randint(1, 4))
        counts = [rng.randint(1, 5) for _ in lengths]
        budget = rng.randint(0, sum(a * b for a, b in zip(lengths, counts)))
        taken = mixing.fit_budget(lengths, counts, budget)
        total = sum(a * b for a, b in zip(lengths, taken))
        sums = {sum(a * b for a, b in zip(lengths, some)) for some in itertools.product(*(range(n + 1) for n in counts))}
        assert all(0 <= t <= n for t, n in zip(taken, counts)) and total == max(s for s in sums if s <= budget)


def test_rare_lengths_are_taken_as_often_as_common_ones():
    lengths = list(range(100, 600))
    budget = 3 * sum(lengths) // 10
    mixes = [mixing.fit_budget(lengths, [1] * 500, budget, seed) for seed in range(20)]
    for taken in mixes:
        assert sum(a * b for a, b in zip(lengths, taken)) == budget
        assert 0.2 < np.mean(taken[:250]) < 0.4 and 0.2 < np.mean(taken[250:]) < 0.4
    assert np.ptp(np.mean(mixes, axis=0)) < 0.8
    # One long document does not decide over the others.
    taken = mixing.fit_budget([*lengths, 60_000], [1] * 501, budget)
    assert 0 < sum(taken[:250])


def test_mix_takes_whole_documents_near_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED_TOGETHER", 7)
    docs = documents(spark, {i: "w " * (1 + i % 9) for i in range(300)} | {300: None})
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 301 and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 9 and all(r.taken <= 2 * r.size for r in own)
    assert mixing.mix_sources(documents(spark, {})).count() == 0
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)
