"""Fill-in-the-middle: move the middle of a text behind its end, so that a model learns to write what is missing."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Texts of a hundred that stay as they are, and transformed ones of a hundred whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: A chunk ends where the highest bits of the hash of the last 16 bytes are zero: after 2 KiB on average.
CHUNK_BITS = 11
#: Bytes of chunks that a worker remembers.
REMEMBERED = 64 << 20
TEXTS_AT_ONCE = 1_000
_BYTE_VALUES = np.random.default_rng(16).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions behind which a chunk ends, chosen by the content around them alone."""
    rolled = _BYTE_VALUES[data]
    for reach in (1, 2, 4, 8):
        # Twice as many bytes are in each hash after every step.
        earlier = rolled[:-reach] << np.uint32(reach)
        rolled[reach:] += earlier
    return np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def character_starts(data: np.ndarray) -> np.ndarray:
    """Where the characters of UTF-8 bytes start; a chunk may begin inside one, which then counts for the chunk before."""
    return np.flatnonzero(data & 0xC0 != 0x80)


class ChunkCounts:
    """How many characters start in a chunk; equal chunks are counted once."""

    def __init__(self):
        self.known: dict[bytes, int] = {}
        self.size = 0

    def of(self, chunk: bytes) -> int:
        found = self.known.get(chunk)
        if found is None:
            found = len(character_starts(np.frombuffer(chunk, np.uint8)))
            if self.size > REMEMBERED:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


class CountedText:
    """A text's bytes with the characters before each of its chunks."""

    def __init__(self, data: bytes, counts: ChunkCounts):
        self.data = data
        ends = chunk_ends(np.frombuffer(data, np.uint8))
        self.borders = np.unique(np.concatenate([[0], ends, [len(data)]])).tolist()
        each = [counts.of(data[a:b]) for a, b in zip(self.borders, self.borders[1:])]
        self.before = np.concatenate([[0], np.cumsum(each, dtype=np.int64)])
        self.n_chars = int(self.before[-1])

    def byte_of(self, char: int) -> int:
        """Position of the byte with which a character starts; the text's end for the number of characters."""
        if char >= self.n_chars:
            return len(self.data)
        chunk = int(np.searchsorted(self.before, char, "right")) - 1
        start, end = self.borders[chunk:chunk + 2]
        return start + int(character_starts(np.frombuffer(self.data[start:end], np.uint8))[char - self.before[chunk]])


def rearrange(doc_id: int | None, text: CountedText, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple:
    """``(n_chars, form, prefix_chars, middle_chars, output)`` of one text."""
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, form, order = (int.from_bytes(drawn[i:i + 4]) for i in (0, 4, 8, 12))
    data, n = text.data, text.n_chars
    markers = p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not data or form % 100 >= 100 - plain_percent or any(marker in data for marker in markers):
        return n, PLAIN, None, None, data
    first, last = sorted((one % (n + 1), other % (n + 1)))
    a, b = text.byte_of(first), text.byte_of(last)
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if order % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, first, last - first, b"".join((s, suffix, p, prefix, m, middle))
    return n, PREFIX_FIRST, first, last - first, b"".join((p, prefix, s, suffix, m, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``(doc_id, n_chars, form, prefix_chars, middle_chars, output)`` of every whole text.

    Two cuts drawn from ``seed`` and ``doc_id`` part a text into prefix,
    middle and suffix, by characters.  The output is
    ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or
    ``<S>suffix<P>prefix<M>middle`` (``spm``).  Texts that are empty or hold a
    marker, and ``plain_percent`` of the others, stay as they are (``plain``,
    without numbers of characters).  ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored.  A NULL text is an empty one, a NULL ``doc_id`` draws
    like an empty one; repeated rows give repeated results.
    """
    out = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("form", pa.string()),
                     ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            for part in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
                ids, texts = part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()
                rows = [rearrange(doc_id, CountedText(data or b"", counts), seed, plain_percent, suffix_first_percent)
                        for doc_id, data in zip(ids, texts)]
                n, form, prefix, middle, output = zip(*rows)
                columns = [part.column(0), n, form, prefix, middle, pa.array(output, pa.binary())]
                yield pa.record_batch([pa.array(c, f.type) if isinstance(c, tuple) else c.cast(f.type)
                                       for c, f in zip(columns, out)], schema=out)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, n_chars long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    def part(marker: str, i: int, text: Column) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(i))

    ends, middle = part(MIDDLE, 1, output), part(MIDDLE, 2, output)
    prefix_first = F.concat(part(PREFIX, 2, part(SUFFIX, 1, ends)), middle, part(SUFFIX, 2, ends))
    suffix_first = F.concat(part(PREFIX, 2, ends), middle, part(SUFFIX, 2, part(PREFIX, 1, ends)))
    return F.when(form == PREFIX_FIRST, prefix_first).when(form == SUFFIX_FIRST, suffix_first).otherwise(output)
