"""Removes byte passages that occur earlier in the corpus, found in sorted suffixes of the text that may repeat."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.repeats import ANCHOR_COLUMNS, anchor_rows, covered, packed_spans, repeated_places, runs, spans_of, texts_of
from metricwatch.llm.suffix_sort import sorted_suffixes

#: Bytes of a passage that counts as repeated, and of the mark that stands for it.
WINDOW, MARK = 100, 24
#: Bytes of text whose suffixes are sorted together, unless one mark has more.
SHARD = 1 << 20
#: A mark is frequent if so many stretches have it in one of SAMPLED documents; all of them have some 16,000, or 2 MB of text.
FREQUENT, SAMPLED = 256, 64
#: Rows, and pieces known in a group of texts, that are held at a time.
HELD = 200_000
#: Window starts whose marks are chosen at a time.
CHOSEN_AT_ONCE = 1 << 22
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_PLACE = np.uint64((1 << 23) - 1)


def _mark_hashes(eights: list[np.ndarray]) -> np.ndarray:
    """Hashes of marks, each given by its bytes in eights."""
    hashes = sum((part ^ part >> np.uint64(29)) * factor for part, factor in zip(eights, _FACTORS))
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[0]
    return hashes ^ hashes >> np.uint64(29)


def _eights(text: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def marked_stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same mark: its hash, the first window's start, the number of windows and the mark's start.

    A window's mark is the MARK bytes in it with the smallest hash, the last
    ones of equal hashes.  So equal windows have equal marks, wherever they
    are.
    """
    found = []
    for start in range(0, len(text) - WINDOW + 1, CHOSEN_AT_ONCE):
        part = text[start:start + CHOSEN_AT_ONCE + WINDOW - 1]
        eight, n = _eights(part), len(part) - MARK + 1
        hashes = _mark_hashes([eight[k:k + n] for k in range(0, MARK, 8)])
        # The low bits give way to the place, counted down, so the least number is the last of the least hashes.
        least = (hashes & ~_PLACE) | (_PLACE - np.arange(n, dtype=np.uint64))
        wide, width = WINDOW - MARK + 1, 1
        while 2 * width <= wide:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(part) - WINDOW + 1], least[wide - width:][:len(part) - WINDOW + 1])
        heads = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        at = (_PLACE - (least[heads] & _PLACE)).astype(np.int64)
        found.append((hashes[at], heads + start, np.diff(np.append(heads, len(least))), at + start))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


#: A stretch as one number: its start, then 8 bits each for the number of windows and the mark's distance from the start.
def _pack(start: np.ndarray, n: np.ndarray, mark: np.ndarray) -> np.ndarray:
    return start << 16 | n << 8 | mark - start


def marks_of(docs: DataFrame) -> DataFrame:
    """``(key, salt, doc_id, place)``: the marked stretches of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in texts_of(batches):
            found = [marked_stretches(text or b"") for _, text in group]
            keys, starts, sizes, marks = (np.concatenate(f) for f in zip(*found))
            ids = np.repeat(np.array([r[0] for r in group], np.int64), [len(f[0]) for f in found])
            yield anchor_rows(keys, ids, _pack(starts, sizes, marks))

    return docs.mapInArrow(run, ANCHOR_COLUMNS)


def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    ids, starts, sizes = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())],
                           names=["doc_id", "start", "n"])


def frequent_marks(texts: DataFrame) -> frozenset[int]:
    """Marks that so many stretches have that one task should not compare them all.

    They are counted in a sample, with all texts that are long enough to make
    a mark frequent alone.  A miscount changes how stretches are compared, not
    what is found.
    """
    some = texts.where((F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0) | (F.length("text") > SHARD))
    return frozenset(r.key for r in marks_of(some).groupBy("key").count().where(F.col("count") >= FREQUENT).select("key").collect())


def stretches_to_compare(near: DataFrame, frequent: frozenset[int] = frozenset()) -> DataFrame:
    """``(doc_id, mark, place, piece)``: text of the stretches whose mark repeats, with their places as packed before.

    Of equal pieces in a group of texts only the earliest is kept for
    comparison; the others repeat it whole and have a NULL ``piece``.

    A stretch with a ``frequent`` mark is dealt out window by window.  Half of
    the window's digest is then its mark and the other half its piece, so
    equal windows meet, and different surroundings of a common line do not.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * 4
            return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

        for group in texts_of(batches):
            first: dict[bytes, tuple[int, int]] = {}
            rows = []

            def known(piece: bytes, here: tuple[int, int]) -> tuple[bytes, bool]:
                digest = blake2b(piece, digest_size=16).digest()
                return digest, first.setdefault(digest, here) < here

            for doc_id, text, places in sorted((r for r in group if r[2]), key=lambda r: r[0]):
                places = np.sort(np.array(places, np.int64))
                marks = (places >> 16) + (places & 255)
                eight = _eights(text)
                hashes = _mark_hashes([eight[marks + k] for k in range(0, MARK, 8)]).view(np.int64)
                for mark, place in zip(hashes.tolist(), places.tolist()):
                    start, n = place >> 16, place >> 8 & 255
                    piece = text[start:start + n + WINDOW - 1]
                    again = known(piece, (doc_id, start))[1]
                    if again or mark not in frequent:
                        rows.append((doc_id, mark, place, None if again else piece))
                    else:
                        for k in range(n):
                            # A piece of one window is known already, as itself.
                            digest, again = known(piece[k:k + WINDOW], (doc_id, start + k))
                            rows.append((doc_id, int.from_bytes(digest[:8], "little", signed=True), start + k << 16 | 1 << 8,
                                         None if again else digest[8:]))
                    if len(rows) >= HELD:
                        yield batch_of(rows)
                        rows = []
                    if len(first) >= HELD:
                        first.clear()
            yield batch_of(rows)

    names = ["doc_id", "mark", "place", "piece"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return near.mapInArrow(run, "doc_id long, mark long, place long, piece binary")


def repeats_in_shard(pieces: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Window runs ``(doc_id, start, n)`` whose bytes start earlier in the shard.

    Suffixes that share WINDOW bytes or more with their neighbour in sorted
    order start with the same window; all but the earliest one repeat it.
    """
    letters, heads = [], []
    for _, _, piece in pieces:
        heads.append(len(letters))
        letters.extend(b + 2 for b in piece)
        letters.append(1)
    letters.append(0)
    again: list[tuple[int, int]] = []
    same: list[tuple[int, int]] = []
    for at, shared in sorted_suffixes(letters, WINDOW):
        if shared < WINDOW:
            again += sorted(set(same))[1:]
            same = []
        doc_id, start, piece = pieces[owner := bisect_right(heads, at) - 1]
        if at - heads[owner] + WINDOW <= len(piece):
            same.append((doc_id, start + at - heads[owner]))
    again = sorted(set(again + sorted(set(same))[1:]))
    joined: list[list[int]] = []
    for doc_id, start in again:
        if joined and joined[-1][0] == doc_id and joined[-1][1] + joined[-1][2] == start:
            joined[-1][2] += 1
        else:
            joined.append([doc_id, start, 1])
    return [tuple(x) for x in joined]


def _reach(parts: list[bytes]) -> list[int]:
    """How far each text agrees from its start with the one among the others that agrees longest."""
    reach = [0] * len(parts)
    order = sorted(range(len(parts)), key=parts.__getitem__)
    for a, b in zip(order, order[1:]):
        shared = common_prefix_of(parts[a], parts[b])
        reach[a], reach[b] = max(reach[a], shared), max(reach[b], shared)
    return reach


def common_prefix_of(a: bytes, b: bytes) -> int:
    """How many bytes two texts share from their start."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def narrowed(pieces: dict[bytes, tuple[int, int, int]]) -> tuple[list[tuple[int, int, bytes]], list[tuple[int, int, int]]]:
    """Of the different pieces with one mark, what may hold a window that another has too, and runs known to repeat.

    Before and behind the mark, a piece is cut where it stops to agree with
    any other piece.  Of pieces that are then equal, the earliest is kept.
    """
    texts = list(pieces)
    before = _reach([t[:pieces[t][2]][::-1] for t in texts])
    behind = _reach([t[pieces[t][2] + MARK:] for t in texts])
    kept: dict[bytes, tuple[int, int]] = {}
    again = []
    for doc_id, start, text in sorted((pieces[t][0], pieces[t][1] + pieces[t][2] - b,
                                       t[pieces[t][2] - b:pieces[t][2] + MARK + e]) for t, b, e in zip(texts, before, behind)):
        if len(text) >= WINDOW and kept.setdefault(text, (doc_id, start)) != (doc_id, start):
            again.append((doc_id, start, len(text) - WINDOW + 1))
    return [(*place, text) for text, place in kept.items()], again


def repeated_windows(stretches: DataFrame) -> DataFrame:
    """``(doc_id, start, n)``: runs of windows that start earlier in the corpus.

    All pieces with one mark meet in one partition.  Where they are all equal,
    all but the earliest repeat it.  Of the others, equal pieces are one
    piece, the earliest, and parts that no other piece has are cut off.  The
    rest is sorted by suffix, shard by shard.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, rows = [], 0, []
        mark, own = None, {}

        def close() -> int:
            if len(own) < 2:
                return 0
            left, again = narrowed(own)
            rows.extend(again)
            if len(left) < 2:
                # Different windows around one mark differ, so a single piece repeats nothing.
                return 0
            shard.extend(left)
            return sum(len(x[2]) for x in left)

        for batch in batches:
            known = batch.filter(pc.is_null(batch.column("piece")))
            yield known.select(["doc_id", "start", "n"])
            for new, doc_id, start, n, at, piece in zip(*(c.to_pylist() for c in batch.filter(pc.is_valid(batch.column("piece"))).columns)):
                if new != mark:
                    size += close()
                    mark, own = new, {}
                    if size >= SHARD:
                        rows.extend(repeats_in_shard(shard))
                        shard, size = [], 0
                if own.setdefault(piece, (doc_id, start, at))[:2] < (doc_id, start):
                    rows.append((doc_id, start, n))
            yield _spans(rows)
            rows.clear()
        close()
        yield _spans(rows + (repeats_in_shard(shard) if shard else []))

    # Stretches known to repeat need no comparison and are spread over all partitions.
    spread = F.when(F.col("piece").isNull(), F.xxhash64("doc_id", "place")).otherwise(F.col("mark"))
    met = (stretches.withColumn("mark", spread).repartition("mark").sortWithinPartitions("mark", "doc_id", "place")
           .selectExpr("mark", "doc_id", "cast(shiftright(place, 16) AS int) AS start", "cast(shiftright(place, 8) & 255 AS int) AS n",
                       "cast(place & 255 AS int) AS at", "piece"))
    same = Window.partitionBy("mark")
    alike = (met.withColumn("alike", F.min("piece").over(same) == F.max("piece").over(same))
             .withColumn("first", F.min(F.struct("doc_id", "start")).over(same))
             .where("piece IS NULL OR NOT alike OR first < struct(doc_id, start)"))
    return alike.select("mark", "doc_id", "start", "n", "at", F.expr("CASE WHEN NOT alike THEN piece END AS piece")) \
        .mapInArrow(run, "doc_id long, start int, n int")


def whole_characters_of(text: bytes, gone: np.ndarray) -> np.ndarray:
    """``gone`` with all bytes of the UTF-8 characters of which it has some."""
    character = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    cut = np.zeros(len(text) + 1, bool)
    cut[character[gone]] = True
    return cut[character]


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: every text without the passages that occur earlier.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A byte of
    the UTF-8 text is removed if WINDOW bytes around it also start earlier, in
    a document with a smaller ``doc_id`` or further up in the same one; all
    passages are judged on the texts as given, and overlaps count.  ``n_spans``
    counts the runs of removed bytes and ``kept`` has the bytes left.  With
    ``whole_characters``, what is left of a character that was cut is removed
    too.  A NULL text is empty.  Repeated rows of a document count as one
    document and give equal rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # Left joins, so that both read the same exchange of the texts.
    near = texts.join(repeated_places(marks_of(texts), F.col("place")), "doc_id", "left") \
        .select("doc_id", "text", "places")
    repeats = repeated_windows(stretches_to_compare(near, frequent_marks(texts))).groupBy("doc_id").agg(packed_spans().alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in texts_of(batches):
            rows = []
            for doc_id, text, spans in group:
                text = text or b""
                gone = covered(len(text), WINDOW, spans_of(spans))
                if whole_characters and spans:
                    gone = whole_characters_of(text, gone)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((doc_id, len(text), len(text) - len(kept), len(runs(gone)[0]), kept))
            ids, total, removed, spans, kept = zip(*rows)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(repeats, "doc_id", "left").select("doc_id", "text", "spans") \
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and rows, and in ``text`` only what ``without_repeats`` keeps.

    Characters of which a part was cut are dropped; all others stay.  Bytes
    that were no valid UTF-8 before become replacement characters.  A column
    ``n_chars`` follows the new text.  A text of repeats only becomes empty,
    and so does a NULL text.
    """
    kept = without_repeats(docs, whole_characters=True).dropDuplicates(["doc_id"]) \
        .select("doc_id", F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    # The other columns travel as one, so none can clash with the new ones.
    others = docs.drop("text").select("doc_id", F.struct("*").alias("others"))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return others.join(kept, "doc_id").select(*(new.get(c, F.col("others")[c].alias(c)) for c in docs.columns))
