"""What the searches for repeated words and repeated bytes share: finding keys that occur twice, and runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text that a task works on at a time; a longer text is one piece.
TEXT_AT_ONCE = 4 << 20


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of Arrow batches in groups of about TEXT_AT_ONCE bytes; the second column is the text."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            held.append(tuple(v.as_py() for v in row))
            size += len(held[-1][1] or b"")
            if size >= TEXT_AT_ONCE:
                yield held
                held, size = [], 0
    if held:
        yield held


def anchor_rows(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """``(key, salt, doc_id, place)`` of anchors; the place's lowest bit says if the key occurs repeatedly here.

    One anchor of each key has the salt 0 and is compared with the rest of the
    corpus.  Its repeats have salts of their own, so a key that is everywhere
    reaches one partition of a shuffle only once per group of texts.
    """
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    salt, known = np.zeros(len(keys), np.int64), np.empty(len(keys), np.int64)
    salt[order] = np.where(same[:-1], np.arange(len(keys)), 0)
    known[order] = same[:-1] | same[1:]
    return pa.record_batch([pa.array(salt), pa.array(ids), pa.array(keys.view(np.int64)), pa.array(places << 1 | known)],
                           names=["salt", "doc_id", "key", "place"])


#: What differs from row to row, the key and the low bytes of the place, lies side by side, so that a shuffle compresses well.
ANCHOR_COLUMNS = "salt long, doc_id long, key long, place long"


def repeated_places(anchors: DataFrame, place: Column, same: Sequence[str] = ("key", "salt")) -> DataFrame:
    """``(doc_id, places)``: per document, the anchors that occur more than once in the corpus, by the columns ``same``."""
    times = F.count("*").over(Window.partitionBy(*same))
    return (anchors.withColumn("times", times).where("place % 2 = 1 OR times > 1")
            .withColumn("place", F.shiftright("place", 1))
            .groupBy("doc_id").agg(F.collect_list(place).alias("places")))


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def packed_spans(start: str = "start", n: str = "n") -> Column:
    """The different runs of windows of a group, each one number; ``spans_of`` reads them."""
    return F.collect_set(F.shiftleft(F.col(start).cast("long"), 32).bitwiseOR(F.col(n).cast("long")))


def spans_of(packed: list[int] | None) -> list[tuple[int, int]]:
    """First window and number of windows of each run."""
    return [(span >> 32, span & 0xFFFFFFFF) for span in packed or ()]


def covered(length: int, window: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """Items covered by windows; ``spans`` has the first window's start and the number of windows of each run."""
    steps = np.zeros(length + 1, np.int64)
    for start, n in spans:
        steps[start] += 1
        steps[start + n - 1 + window] -= 1
    return np.cumsum(steps[:-1]) > 0
