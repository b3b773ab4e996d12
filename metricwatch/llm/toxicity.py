"""Toxicity scores from how much better a dictionary of toxic text compresses a passage than one of ordinary text."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that are read for training, by label.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 2000, 4000
ORDINARY_WINDOWS = 50_000
#: Parts of the labelled texts, each scored with dictionaries of the others for calibration.
FOLDS = 2
DICTIONARY_BYTES = 4096
LEVEL = 9
#: A window is a word between spaces, or so many bytes of a longer one.  In front stand bytes that always compress,
#: behind it bytes that never do, so that every byte a dictionary saves shows in the length.
WINDOW_BYTES = 48
FRONT, BACK = b"\0" * 24, bytes(range(1, 9))
#: A toxic fragment: its length, the least share of toxic documents with it, and how much rarer it is in ordinary ones.
FRAGMENT, FRAGMENT_SHARE, FRAGMENT_LIFT = 5, 0.02, 12
#: Bytes saved from which a window counts as leaning to toxic.
LEANS = 2
TOXIC_FROM = 0.7
REMEMBERED = 500_000
_LETTERS = re.compile(r"[^\W\d_]+").findall


class ToxicModel(NamedTuple):
    """Two dictionaries and the weights that turn window lengths into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def windows(text: str) -> set[bytes]:
    """The distinct windows of a whole text, in lower case."""
    found = {b" " + word.encode() + b" " for word in set(_LETTERS(text.lower()))}
    long = [w for w in found if len(w) > WINDOW_BYTES]
    found.difference_update(long)
    found.update(w[i:i + WINDOW_BYTES] for w in long for i in range(0, len(w), WINDOW_BYTES // 2))
    return found


class Scorer:
    """Scores texts with a model and remembers the windows met so far."""

    def __init__(self, model: ToxicModel):
        self.weights = np.array(model.weights)
        self.by_toxic, self.by_ordinary = map(self._compressor, (model.toxic, model.ordinary))
        self.saved: dict[bytes, int] = {}

    @staticmethod
    def _compressor(data: bytes):
        words = zstandard.ZstdCompressionDict(data)
        words.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                        write_dict_id=False).compress

    def saving(self, window: bytes) -> int:
        """Bytes by which the toxic dictionary compresses a window better than the ordinary one."""
        if (known := self.saved.get(window)) is None:
            if len(self.saved) >= REMEMBERED:
                self.saved.clear()
            framed = FRONT + window + BACK
            known = self.saved[window] = len(self.by_ordinary(framed)) - len(self.by_toxic(framed))
        return known

    def features(self, found: Iterable[bytes]) -> list[float]:
        """A constant, the largest saving, and how many windows lean to toxic: on a log scale and as a share."""
        saved = list(map(self.saving, found))
        leaning = sum(s >= LEANS for s in saved)
        return [1.0, float(np.clip(max(saved, default=0), 0, 6)), float(np.log1p(leaning)), leaning / (len(saved) + 5)]

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty one gets the score of a text with nothing toxic in it."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.features(windows(text or ""))), -30, 30))))


def _dictionary(found: list[bytes]) -> bytes:
    """A dictionary of windows: as many of the most frequent ones as fit, then what zstandard's trainer picks.

    The trainer alone needs samples of a hundred times the dictionary's size,
    more than a small set of labels has.  Windows are packed together for it,
    as it skips very short samples.
    """
    often = b"".join(w for w, _ in sorted(Counter(found).items(), key=lambda x: (-x[1], x[0]))[:DICTIONARY_BYTES // 8])
    packs = [b"".join(found[i:i + 12]) for i in range(0, len(found), 12)]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, packs, k=32, d=6, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        trained = b""
    return often[:DICTIONARY_BYTES] + trained or b" " * 8


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a slightly regularised logistic regression, by Newton's method.

    The rarer toxic texts count more, by the root of how much rarer they are.
    """
    w = np.zeros(x.shape[1])
    counts = np.where(y == 1, np.sqrt(max(1.0, (y == 0).sum() / max(1, (y == 1).sum()))), 1.0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (counts * (y - p)) - 0.01 * w)
    return w


def _dictionaries(labelled: list[tuple[set[bytes], int]], rng: random.Random) -> ToxicModel:
    toxic, ordinary = ([w for w, label in labelled if label == k] for k in (1, 0))
    grams = [Counter(g for found in group
                     for g in {w[i:i + FRAGMENT] for w in found for i in range(len(w) - FRAGMENT + 1)})
             for group in (toxic, ordinary)]
    least = max(2, FRAGMENT_SHARE * len(toxic))
    marks = {g for g, n in grams[0].items()
             if n >= least and n * (len(ordinary) + 1) > FRAGMENT_LIFT * (grams[1][g] + 1) * len(toxic)}
    bad = [w for found in toxic for w in sorted(found) if any(w[i:i + FRAGMENT] in marks for i in range(len(w)))]
    good = [w for found in ordinary for w in sorted(found)]
    good = rng.sample(good, min(len(good), ORDINARY_WINDOWS))
    rng.shuffle(bad)
    model = ToxicModel(_dictionary(bad), _dictionary(good), (0.0,) * 4)
    scorer = Scorer(model)
    mistaken = sorted((-scorer.saving(w), w) for w in set(good) if scorer.saving(w) >= LEANS)
    return model._replace(ordinary=b"".join(w for _, w in mistaken)[:DICTIONARY_BYTES] + model.ordinary)


def train(sample: list[tuple[str, int]], seed: int = 0) -> ToxicModel:
    """Train the two dictionaries on labelled texts and calibrate the scores.

    The toxic dictionary is trained on those windows of toxic texts that hold
    a fragment rarely found in ordinary text, the ordinary one on windows of
    ordinary text.  Ordinary windows that the toxic dictionary still
    compresses better are added to the ordinary one.  For calibration, each
    fold of the texts is scored with dictionaries of the other folds.  Without
    any text of one label, nothing can be told apart and scores hardly differ.
    """
    rng = random.Random(seed)
    texts = sorted(set(sample))
    rng.shuffle(texts)
    labelled = [(windows(t), label) for t, label in texts]
    scored = []
    for fold in range(FOLDS):
        scorer = Scorer(_dictionaries([x for i, x in enumerate(labelled) if i % FOLDS != fold], rng))
        scored += [(scorer.features(found), label) for found, label in labelled[fold::FOLDS]]
    x = np.array([f for f, _ in scored] or [[1.0, 0, 0, 0]])
    weights = _logistic(x, np.array([float(label) for _, label in scored] or [0.0]))
    return _dictionaries(labelled, rng)._replace(weights=tuple(map(float, weights)))


def labelled_sample(docs: DataFrame, labels: DataFrame, learnable: Column | None = None) -> list[tuple[str, int]]:
    """Up to TOXIC_SAMPLE toxic and ORDINARY_SAMPLE other labelled texts, picked by a hash of ``doc_id``."""
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    usable = usable.where(learnable) if learnable is not None else usable
    picked = [usable.where(F.col("toxic") == label).select("doc_id", F.col("toxic").cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
              for label, size in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))]
    rows = (docs.where("text IS NOT NULL").select("doc_id", "text")
            .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "label").collect())
    return [(r.text, r.label) for r in rows]


def score_texts(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``(doc_id, score, predicted)``: the probability that each whole text is toxic, and 1 if it is 0.7 or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  NULL and
    empty texts get the score of a text with nothing toxic in it.  Repeated
    rows are scored each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = [scorer.score(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()),
                                   pa.array([int(s >= TOXIC_FROM) for s in scores], pa.int32())],
                                  names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is not predicted to be toxic."""
    names, kinds = docs.columns, docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        at = names.index("text")
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(text.as_py()) < TOXIC_FROM for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, kinds)
