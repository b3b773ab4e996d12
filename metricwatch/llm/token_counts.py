"""Token counts of whole texts: frequent words from a broadcast table, all others from what each worker remembers."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words of the broadcast table, and the longest one in characters.
FREQUENT = 20_000
FREQUENT_CHARS = 64
#: Words that a worker remembers beside the table; longer ones than FREQUENT_CHARS are encoded each time.
REMEMBERED = 400_000
TEXTS_AT_ONCE = 2_000


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs of characters between ASCII white space; white space at either end gives an empty word."""
    return pc.ascii_split_whitespace(pc.fill_null(texts, ""))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE))


def frequent_words(texts: DataFrame, n: int = FREQUENT) -> list[str]:
    """About the ``n`` most frequent words of the column ``text``, counted over all rows.

    Every task counts its own words, keeping the ``n`` most frequent at any
    time, and only those counts are added up over the tasks; the words of the
    texts themselves never leave their task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for part in _slices(batches):
            found = split_words(part.column(0)).values.value_counts()
            words, counts = found.field("values"), found.field("counts")
            fits = pc.less_equal(pc.utf8_length(words), FREQUENT_CHARS)
            new = pa.table({"word": words, "n": counts}).filter(fits)
            held = pa.concat_tables([held, new]).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
            if held.num_rows > 4 * n:
                held = held.sort_by([("n", "descending")]).slice(0, n)
        held = held.sort_by([("n", "descending")]).slice(0, n)
        yield from held.combine_chunks().to_batches()

    counts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    top = counts.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n)
    # Put together by a task: only the n words reach the driver, not every partition's own n.
    return sorted(top.agg(F.collect_list("word")).first()[0])


class WordLengths:
    """Tokens of single words: from the table of frequent words, from memory, or from the tokenizer."""

    def __init__(self, tokenizer: str, words: pa.Array, lengths: np.ndarray):
        # A worker has one core; the tokenizer would start a thread for each of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = without_limits(tokenizer)
        self.words, self.lengths = words, lengths
        self.remembered: dict[str, int] = {}

    def of(self, words: pa.Array) -> np.ndarray:
        """Number of tokens of each word; the words are distinct."""
        at = pc.index_in(words, value_set=self.words)
        found = self.lengths[pc.fill_null(at, 0).to_numpy(zero_copy_only=False)].astype(np.int64)
        missing = np.flatnonzero(at.is_null().to_numpy(zero_copy_only=False))
        if len(missing):
            found[missing] = self._encoded(words.take(pa.array(missing)).to_pylist())
        return found

    def _encoded(self, words: list[str]) -> list[int]:
        known = self.remembered
        if len(known) > REMEMBERED:
            known.clear()
        new = [word for word in words if word not in known]
        fresh = dict(zip(new, count_tokens(self.tokenizer, new)))
        known.update((word, n) for word, n in fresh.items() if len(word) <= FREQUENT_CHARS)
        return [fresh[word] if word in fresh else known[word] for word in words]


def without_limits(tokenizer: str) -> Tokenizer:
    """A tokenizer from the text of its file, without truncation and padding."""
    made = Tokenizer.from_str(tokenizer)
    made.no_truncation()
    made.no_padding()
    return made


def count_tokens(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    return [len(found) for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _worker_lengths(sent: Broadcast) -> WordLengths:
    """The lengths of a Python worker, which remembers words from task to task."""
    return WordLengths(*sent.value)


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer_file: str = TOKENIZER_FILE) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every whole text, without tokens that the tokenizer would add around it.

    For tokenizers whose tokens never reach over white space, so that a
    text's count is the sum of its words'.  ``docs`` has ``doc_id`` and
    ``text``; other columns are ignored.  NULL and empty texts have no tokens;
    repeated rows are counted each.  ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR on the driver; the tokenizer, of fixed
    size, is sent to the executors with the table of frequent words.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_file), encoding="utf-8") as file:
        tokenizer = file.read()
    words = frequent_words(docs)
    # The table's last entry stands for no word; it keeps the table from being empty.
    lengths = np.array([*count_tokens(without_limits(tokenizer), words), 0], np.uint16)
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer, pa.array([*words, None], pa.string()), lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _worker_lengths(sent)
        for part in _slices(batches):
            split = split_words(part.column(1))
            words = split.values.dictionary_encode()
            each = known.of(words.dictionary)[words.indices.to_numpy()]
            before = np.concatenate([[0], np.cumsum(each)])
            ends = before[split.offsets.to_numpy()]
            n_bytes = pc.binary_length(pc.fill_null(part.column(1), "")).cast(pa.int64())
            yield pa.record_batch([part.column(0), n_bytes, pa.array(np.diff(ends), pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
