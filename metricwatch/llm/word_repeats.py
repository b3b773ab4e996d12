"""Removes word passages that occur earlier in the corpus, found by anchors at difference-cover positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.repeats import anchor_rows, covered, packed_spans, repeated_places, spans_of, texts_of

#: Any two positions reach the cover together within PERIOD - 1 steps: each difference modulo PERIOD occurs in it.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Words of a passage that counts as repeated.
WINDOW = 20
#: Words of an anchor: wherever a passage starts, it holds a whole anchor at a cover position.
ANCHOR = WINDOW - PERIOD + 1
_KEY = np.uint64((1 << 64) - (1 << 16))
_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, (2, WINDOW), np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text; words end at ASCII white space."""
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash of every ``size`` consecutive words; ``which`` picks one of two independent ones."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size if n else 0):
        total += words[k:k + n] * _FACTORS[which, k]
    return (total ^ total >> np.uint64(32)) * _FACTORS[which, 0]


def anchors_of(docs: DataFrame) -> DataFrame:
    """``(key, doc_id, place)``: the anchors at cover positions of every text.

    Repeats that are known already need no comparison, so their salt is part
    of the key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in texts_of(batches):
            hashes = [window_hashes(word_hashes(text), ANCHOR) for _, text in group]
            places = [np.flatnonzero(np.isin(np.arange(len(h)) % PERIOD, COVER)) for h in hashes]
            ids = np.repeat(np.array([r[0] for r in group], np.int64), list(map(len, places)))
            # The high 48 bits make a small shuffle; anchors that collide only cost a comparison.
            keys = np.concatenate([h[at] for h, at in zip(hashes, places)]) & _KEY
            rows = anchor_rows(keys, ids, np.concatenate(places))
            salt = rows.column("salt").to_numpy().view(np.uint64) * _FACTORS[0, 2] & _KEY
            yield pa.record_batch([rows.column("doc_id"), pa.array((keys ^ salt).view(np.int64)), rows.column("place")],
                                  names=["doc_id", "key", "place"])

    return docs.mapInArrow(run, "doc_id long, key long, place long")


def candidate_windows(texts: DataFrame) -> DataFrame:
    """``(doc_id, check, key, start, n, later)`` of the windows around repeated anchors.

    Of equal windows in a group of texts, only the earliest is a row of its
    own, to be compared with the rest of the corpus.  The others are known to
    be repeats; runs of them are one row, with ``later`` true.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in texts_of(batches):
            found = []
            for doc_id, text, places in group:
                words = word_hashes(text)
                n = len(words) - WINDOW + 1
                if n <= 0 or not places:
                    continue
                near = np.zeros(n + PERIOD, bool)
                for back in range(PERIOD):
                    at = np.asarray(places) - back
                    near[at[(at >= 0) & (at < n)]] = True
                start = np.flatnonzero(near[:n])
                found.append((window_hashes(words, WINDOW)[start], window_hashes(words, WINDOW, 1)[start].astype(np.uint32),
                              np.full(len(start), doc_id, np.int64), start))
            if not found:
                continue
            key, check, ids, start = map(np.concatenate, zip(*found))
            order = np.lexsort((start, ids, check, key))
            key, check, ids, start = key[order], check[order], ids[order], start[order]
            first = np.ones(len(key), bool)
            first[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
            leader = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
            later = (ids > ids[leader]) | (start > start[leader])
            # In the order of the texts, so that neighbours compress well in the shuffle.
            own = np.flatnonzero(~later)
            own = own[np.lexsort((start[own], ids[own]))]
            yield _rows(key[own], check[own], ids[own], start[own], np.ones(len(own), np.int64), False)
            again = np.lexsort((start[later], ids[later]))
            ids, start = ids[later][again], start[later][again]
            if len(ids):
                heads = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + 1)]))
                salt = (ids[heads] * 1_000_003 + start[heads]).astype(np.uint64)
                yield _rows(salt * _FACTORS[0, 1], salt.astype(np.uint32), ids[heads], start[heads], np.diff(np.append(heads, len(ids))), True)

    return texts.mapInArrow(run, "doc_id long, check long, key long, start int, n int, later boolean")


def _rows(key, check, ids, start, n, later: bool) -> pa.RecordBatch:
    # The check is in the high half, next to the key: what is random lies together and the rest compresses well.
    high = (check.astype(np.uint64) << np.uint64(32)).view(np.int64)
    return pa.record_batch([pa.array(ids), pa.array(high), pa.array(key.view(np.int64)), pa.array(start.astype(np.int32)),
                            pa.array(n.astype(np.int32)), pa.array(np.full(len(key), later))],
                           names=["doc_id", "check", "key", "start", "n", "later"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: every text without the passages that occur earlier.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A word
    is removed if WINDOW consecutive words around it also start earlier, in a
    document with a smaller ``doc_id`` or further up in the same one; all
    passages are judged on the texts as given.  ``kept`` has the words left,
    joined by one space.  NULL texts have no words.  Repeated rows of a
    document count as one document and give equal rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # Left joins, so that both read the same exchange of the texts.
    near = texts.join(repeated_places(anchors_of(texts), F.col("place"), ["key"]), "doc_id", "left").select("doc_id", "text", "places")
    # Dealt out first, so that the place is put together only behind the shuffle.
    repeats = (candidate_windows(near).repartition("key", "check").withColumn("here", F.struct("doc_id", "start"))
               .withColumn("first", F.min("here").over(Window.partitionBy("key", "check")))
               .where("later OR first < here").groupBy("doc_id").agg(packed_spans().alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in texts_of(batches):
            rows = []
            for doc_id, text, spans in group:
                words = (text or b"").split()
                if spans:
                    gone = covered(len(words), WINDOW, spans_of(spans))
                    left = [w for w, g in zip(words, gone.tolist()) if not g]
                else:
                    left = words
                rows.append((doc_id, len(words), len(words) - len(left), b" ".join(left)))
            ids, total, removed, kept = zip(*rows)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(repeats, "doc_id", "left").select("doc_id", "text", "spans") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary") \
        .withColumn("kept", F.col("kept").cast("string"))
