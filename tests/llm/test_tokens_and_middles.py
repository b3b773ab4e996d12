"""Token counts against the tokenizer, and fill-in-the-middle by its definition and by round trip."""

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from metricwatch.llm import fill_middle, token_counts
from tests.llm.rows import TEXTS, documents

PIECES = ["a", "B", "'s", "'S", " ", "  ", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "é", "́", "Σ", "İ", "<|endoftext|>",
          "<|startoftext|>", "<|EndOfText|>", "12", "½", "漢字", "🙂", "‍", "ß", "...", "\n", "ing", "the", "\x00", "<P>", "<", "S>"]


def odd_texts(n):
    """Made-up texts of odd characters, control strings and white space, with some repeats, behind the shared ones."""
    rng = random.Random(n)
    return TEXTS | {100 + i: "".join(rng.choices(PIECES, k=rng.randint(0, 30))) for i in range(n)}


@pytest.mark.parametrize("frequent", [3, 20_000])
def test_token_counts_match_the_tokenizer(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "REMEMBERED", 10)
    texts = odd_texts(1500)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    want = tokenizer.encode_batch([text or "" for text in texts.values()], add_special_tokens=False)
    docs = documents(spark, texts)
    words = token_counts.frequent_words(docs, frequent)
    monkeypatch.setattr(token_counts, "frequent_words", lambda _: words)
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs).collect()}
    assert got == {doc_id: len(found) for doc_id, found in zip(texts, want)}


def test_frequent_words_are_counted_over_all_tasks(spark):
    texts = {i: f"common w{i} usual" if i % 3 else f"common w{i}" for i in range(300)}
    assert token_counts.frequent_words(documents(spark, texts).repartition(7), 2) == ["common", "usual"]
    assert token_counts.token_counts(documents(spark, {})).count() == 0


def test_middles_are_moved_and_read_back(spark):
    texts = odd_texts(1500)
    made = fill_middle.fill_in_middle(documents(spark, texts))
    rows = made.withColumn("original", fill_middle.original_text(made.output, made.form)).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row.doc_id] or ""
        drawn = sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
            want = ("plain", None, None, text)
        elif h4 % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == want
        assert row.n_chars == len(text) and row.original == text
    assert fill_middle.fill_in_middle(documents(spark, {})).count() == 0


def test_characters_are_found_across_chunks(monkeypatch):
    monkeypatch.setattr(fill_middle, "CHUNK_BITS", 2)
    monkeypatch.setattr(fill_middle, "REMEMBERED", 50)
    counts = fill_middle.ChunkCounts()
    text = "añb漢c🙂" * 40 + "z"
    counted = fill_middle.CountedText(text.encode(), counts)
    assert len(counted.borders) > 20 and counted.n_chars == len(text)
    for i in range(len(text) + 1):
        assert counted.byte_of(i) == len(text[:i].encode())


def test_chunks_follow_the_content():
    rng = random.Random(1)
    shared = rng.randbytes(40_000)
    chunks = []
    for start in (b"", b"x" * 777):
        data = fill_middle.np.frombuffer(start + shared, "uint8")
        ends = fill_middle.chunk_ends(data).tolist()
        chunks.append({data[a:b].tobytes() for a, b in zip(ends, ends[1:])})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1 > 5
