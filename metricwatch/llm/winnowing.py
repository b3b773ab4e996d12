"""Document fingerprints by winnowing, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Words of a k-gram, and k-grams of a window: texts that share GRAM + WINDOW - 1 words in a row share a fingerprint.
GRAM = 5
WINDOW = 4


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` reads it inside functions over arrays."""
    return F.element_at(F.transform(F.array(value), use), 1)


def gram_hashes(text: Column, gram: int) -> Column:
    """Hashes of every run of ``gram`` words; of all words if there are fewer, none if there are none."""
    words = F.array_remove(F.split(text, SPACE), "")
    # The last hashes reach over the end and are cut off.
    runs = lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, gram))))
    return bind(F.transform(words, lambda word: F.xxhash64(word)), lambda h: F.when(
        F.size(h) > 0, F.slice(runs(h), 1, F.greatest(F.size(h) - gram + 1, F.lit(1))))
        .otherwise(F.array().cast("array<bigint>")))


def _run(g: Column, x: Column, i: Column, side: int, most: int) -> Column:
    """How many neighbours in a row on one side leave ``x`` the window's choice: none smaller, and on the right none equal."""
    run = F.lit(most)
    for step in range(most, 0, -1):
        other = F.get(g, i + side * step)
        run = F.when(other >= x if side < 0 else other > x, run).otherwise(step - 1)
    return run


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The winnowed fingerprint of a text: an array of ``(hash, position)``, positions counted in k-grams from 0.

    In every window of k-grams the smallest hash is kept, the rightmost one
    of equal hashes, and once only.  So a k-gram is kept if the neighbours
    that it beats reach over some whole window.  A text with fewer k-grams
    than a window is one window.
    """
    at = lambda g, i: F.struct(F.get(g, i).alias("hash"), i.alias("position"))
    beats = lambda g, x, i: _run(g, x, i, -1, window - 1) + _run(g, x, i, 1, window - 1) >= window - 1
    last = lambda g: F.size(g) - F.array_position(F.reverse(g), F.array_min(g)).cast("int")
    return bind(gram_hashes(text, gram), lambda g: F.when(
        F.size(g) >= window, F.transform(F.filter(F.sequence(F.lit(0), F.size(g) - 1), lambda i: beats(g, F.get(g, i), i)),
                                          lambda i: at(g, i)))
        .when(F.size(g) > 0, F.array(at(g, last(g))))
        .otherwise(F.array().cast("array<struct<hash:bigint,position:int>>")))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint's digest: equal for equal fingerprints, positions included."""
    return F.md5(fingerprint.cast("string").cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""
    left, right = a["hash"], b["hash"]
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / union)


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with the column ``fingerprint`` added, the winnowed fingerprint of the whole ``text``.

    NULL texts and texts without words have an empty fingerprint.  An earlier
    column of that name is replaced.
    """
    return docs.withColumn("fingerprint", winnow(F.coalesce("text", F.lit("")), gram, window))
