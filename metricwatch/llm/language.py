"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that each language is learned from, about; words and n-grams kept of each language, the most frequent.
SAMPLE_PER_LANGUAGE = 2000
WORDS_PER_LANGUAGE = 20_000
GRAMS_PER_LANGUAGE = 20_000
LONGEST_GRAM = 5
#: Count that a language is credited with for a word or n-gram it lacks.
UNSEEN = 0.5
REMEMBERED = 500_000
UNDETERMINED = "und"
_WORDS = re.compile(r"[^\W\d_]+").findall


class LanguageModel(NamedTuple):
    """Log frequency of words and n-grams in each of ``languages``."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case; number signs such as a half may stand among them, but not alone."""
    return [w for w in _WORDS(text.lower()) if w[0].isalpha() or any(map(str.isalpha, w))]


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class Identifier:
    """Scores texts with a model and remembers the words met so far."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.word_at = {word: i for i, word in enumerate(model.words)}
        self.gram_at = {gram: i for i, gram in enumerate(model.grams, len(model.words))}
        self.unknown = [len(model.words) + len(model.grams)]
        self.table = np.array([*model.words.values(), *model.grams.values(), np.zeros(len(model.languages))])
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((REMEMBERED, len(model.languages)))

    def _parts(self, word: str) -> list[int]:
        """Where the table has a known word, else its longest n-grams that are known."""
        if (known := self.word_at.get(word)) is not None:
            return [known]
        for n in range(LONGEST_GRAM, 0, -1):
            if found := [at for at in map(self.gram_at.get, grams_of(word, n)) if at is not None]:
                return found
        return self.unknown

    def _learn(self, words: list[str]) -> None:
        """Score words not met before, each with the mean log frequencies of its parts."""
        parts = list(map(self._parts, words))
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        sums = np.add.reduceat(self.table[np.fromiter(chain.from_iterable(parts), np.int64)], np.cumsum(sizes) - sizes)
        at = len(self.rows)
        self.scores[at:at + len(words)] = sums / sizes[:, None]
        self.rows.update(zip(words, range(at, at + len(words))))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = words_of(text or "")
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), REMEMBERED // 2):
            part = words[start:start + REMEMBERED // 2]
            new = set(part).difference(self.rows)
            if len(self.rows) + len(new) > REMEMBERED:
                self.rows.clear()
                new = set(part)
            if new:
                self._learn(sorted(new))
            total += self.scores.take(list(map(self.rows.__getitem__, part)), axis=0).sum(axis=0)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _top_log_frequencies(counts: DataFrame, item: str, kept: int, languages: list[str]) -> dict[str, np.ndarray]:
    """Log frequency by language of the ``kept`` most frequent items of each."""
    totals = {r.lang: float(r.n) for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    table: dict[str, np.ndarray] = {}
    for at, lang in enumerate(languages):
        for row in counts.where(F.col("lang") == lang).orderBy(F.desc("n"), item).limit(kept).select(item, "n").collect():
            table.setdefault(row[0], np.full(len(languages), UNSEEN))[at] += row[1]
    base = np.log([totals.get(lang, 0.0) + 1 for lang in languages])
    return {key: np.log(n) - base for key, n in table.items()}


def train(docs: DataFrame, learnable: Column | None = None) -> LanguageModel:
    """Learn word and n-gram frequencies from the ``text`` and ``lang`` of about SAMPLE_PER_LANGUAGE documents a language.

    The sample is picked by a hash of ``doc_id``.  Rows with a NULL ``text``
    or ``lang`` teach nothing.  The counting runs on the executors; only the
    most frequent items reach the driver.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    usable = usable.where(learnable) if learnable is not None else usable
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, SAMPLE_PER_LANGUAGE / sizes[lang])))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[str, str]] = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.update((lang, w) for w in words_of(text.as_py()))
            yield pa.record_batch([pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                                   pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])

    words = picked.select("lang", "text").mapInArrow(count, "lang string, word string, n long") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    grams = words.select("lang", "n", marked.alias("marked")).select(
        "lang", "n", F.explode(F.flatten(F.array(*(
            F.transform(F.sequence(F.lit(1), F.greatest(F.length("marked") - n + 1, F.lit(1))),
                        lambda i, n=n: F.substring("marked", i, F.lit(n))) for n in range(1, LONGEST_GRAM + 1))))).alias("gram")) \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    model = LanguageModel(languages, _top_log_frequencies(words, "word", WORDS_PER_LANGUAGE, languages),
                          _top_log_frequencies(grams, "gram", GRAMS_PER_LANGUAGE, languages))
    words.unpersist()
    grams.unpersist()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)``: the likeliest language of every whole text and its probability.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts
    that are NULL or have no letters give ``und`` and 0, as does a model
    without languages.  Equal likelihoods go to the first language by name.
    The model's size is bounded and it is broadcast.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(sent.value)
        for batch in batches:
            found = [identifier.identify(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")
