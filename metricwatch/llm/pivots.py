"""Near-duplicate embeddings through an index of the reference points that are nearest to them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.components import connected_components
from metricwatch.llm.scratch import Scratch

#: Vectors that an index is fitted on, at most about; half of them can become reference points.
SAMPLE, PROBES = 4096, 1024
LINK = 0.93
#: Share of pairs at a cosine of LINK that an index has to find among its probes.
RECALL = 0.97
#: Indexes to choose from: numbers of pivots, of nearest pivots that describe a vector, and of those a pair must share.
PIVOTS, NEAREST, SHARED = (64, 128, 256, 512, 1024, 2048), range(3, 17), range(1, 5)
#: Comparisons that cost as much as one more entry in a list.
ENTRY_COST = 100
#: Vectors of one list that are compared in one go; longer lists are compared block against block.
BLOCK = 1024


class Index(NamedTuple):
    """Unit vectors as pivots, how many of them describe a vector, and how many a pair shares to be compared."""

    pivots: np.ndarray
    nearest: int
    shared: int


def pick_pivots(unit: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the given unit vectors, in their order, no two of which would be linked."""
    picked = unit[:1]
    for v in unit[1:]:
        if len(picked) < most and np.max(picked @ v) < LINK:
            picked = np.vstack([picked, v])
    return picked


def describe(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of each vector, nearest first."""
    found = [np.zeros((0, min(nearest, len(pivots))), np.int64)]
    for start in range(0, len(vectors), BLOCK):
        far = -(vectors[start:start + BLOCK] @ pivots.T)
        near = np.argpartition(far, nearest - 1, axis=1)[:, :nearest] if nearest < len(pivots) else np.argsort(far, axis=1)
        found.append(np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1, kind="stable"), 1))
    return np.concatenate(found)


def fit_index(sample: np.ndarray, others: float) -> Index:
    """The cheapest index that finds RECALL of the pairs at a cosine of LINK.

    ``others`` is the number of vectors that one has to be told apart from.
    Half of the sample gives pivots; every other vector gets partners at a
    cosine of LINK in random directions, and the shared pivots are counted for
    partners and for strangers.  More vectors make more pivots and longer
    descriptions worth their cost, so lists stay short.
    """
    rng = np.random.default_rng(0)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    pivots = pick_pivots(unit[:(len(unit) + 1) // 2], max(PIVOTS))
    probes = unit[len(unit) // 2:][:PROBES]
    strangers = np.triu(probes @ probes.T < LINK, 1)
    probes = np.tile(probes, (-(-PROBES // len(probes)), 1))
    away = rng.normal(size=probes.shape)
    away -= (away * probes).sum(axis=1, keepdims=True) * probes
    partners = LINK * probes + np.sqrt(1 - LINK ** 2) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    choices = []
    for count in sorted({min(n, len(pivots)) for n in PIVOTS}):
        most = min(max(NEAREST), count)
        own, theirs = (describe(v, pivots[:count], most) for v in (probes, partners))
        for nearest in sorted({min(n, count) for n in NEAREST}):
            a, b = np.zeros((2, len(probes), count), np.float32)
            np.put_along_axis(a, own[:, :nearest], 1, axis=1)
            np.put_along_axis(b, theirs[:, :nearest], 1, axis=1)
            found = (a * b).sum(axis=1)
            alike = np.bincount((a[:len(strangers)] @ a[:len(strangers)].T)[strangers].astype(int), minlength=nearest + 1)
            for shared in (n for n in SHARED if n <= nearest):
                compared = sum(n * comb(i, shared) for i, n in enumerate(alike)) / max(1, alike.sum())
                recall = float((found >= shared).mean())
                choices.append((-min(recall, RECALL), ENTRY_COST * comb(nearest, shared) + compared * others, count, nearest, shared))
    _, _, count, nearest, shared = min(choices)
    return Index(pivots[:count], nearest, shared)


def _vectors(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _list_keys(pivots: np.ndarray) -> np.ndarray:
    """One number for each row of up to four pivots in ascending order."""
    return (pivots << 16 * np.arange(pivots.shape[1])).sum(axis=1)


def _lowest_common(a: np.ndarray, b: np.ndarray, shared: int) -> np.ndarray:
    """The list of the ``shared`` lowest pivots that two descriptions in ascending order have in common."""
    common = (a[:, :, None] == b[:, None, :]).any(axis=2)
    place = np.cumsum(common, axis=1)
    return np.where(common & (place <= shared), a << 16 * np.clip(place - 1, 0, 3), 0).sum(axis=1)


def described(classes: DataFrame, indexes: dict[int, Index]) -> DataFrame:
    """``classes`` with ``near``, the nearest pivots of each vector in ascending order, and ``lists``, its inverted lists.

    A vector is in the list of every combination of as many of its nearest
    pivots as a pair must share.  ``indexes`` has one for each length of vectors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            lengths = pc.list_value_length(mixed.column("embedding")).to_numpy()
            for length in np.unique(lengths).tolist():
                batch = mixed.filter(pa.array(lengths == length))
                pivots, nearest, shared = indexes[length]
                near = np.sort(describe(_vectors(batch.column("embedding")), pivots, nearest), axis=1)
                lists = np.stack([_list_keys(near[:, list(c)]) for c in combinations(range(near.shape[1]), shared)], axis=1)
                added = [pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1, dtype=np.int32) * v.shape[1]), pa.array(v.ravel()))
                         for v in (near, lists)]
                yield pa.record_batch([*batch.columns, *added], names=[*batch.schema.names, "near", "lists"])

    return classes.select("label", "vec_id", "copies", "embedding").mapInArrow(
        run, "label string, vec_id long, copies long, embedding array<double>, near array<long>, lists array<long>")


def compare_lists(members: DataFrame, shared: dict[int, int]) -> DataFrame:
    """``(vec_id, n, low)``: links of each vector in one list, and the smallest vector it reaches there.

    A pair that shares several lists counts in the one of its lowest shared
    pivots only.  Links are counted, not listed, so a crowd of near copies
    makes no row for each pair.  ``shared`` is the number of pivots that name a
    list, for each length of vectors.
    """
    def links(pivots, one_block, ids, near, copies, side, vectors) -> list[tuple[int, int, int]]:
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        linked = np.triu((vectors @ vectors.T) / np.outer(norms, norms) >= LINK, 1)
        if not one_block:
            # Pairs inside a block belong to the block's own comparison.
            linked &= side[:, None] != side
        i, j = np.nonzero(linked)
        own = np.concatenate([_lowest_common(near[i[s:s + BLOCK * 64]], near[j[s:s + BLOCK * 64]], shared[vectors.shape[1]]) == pivots
                              for s in range(0, max(1, len(i)), BLOCK * 64)])
        i, j = i[own], j[own]
        n = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        low, before = ids.copy(), None
        while before is None or (low != before).any():
            before = low.copy()
            np.minimum.at(low, i, before[j])
            np.minimum.at(low, j, before[i])
        return [(int(ids[k]), int(n[k]), int(low[k])) for k in np.flatnonzero(n)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(table: pa.Table) -> pa.RecordBatch:
            keys = np.stack([table.column(c).to_numpy() for c in ("list", "pivots", "a", "b")], axis=1)
            cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1), [True]]))
            ids, copies, side = (table.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
            near, embedding = (table.column(c).combine_chunks() for c in ("near", "embedding"))
            rows = [row for s, e in zip(cuts[:-1].tolist(), cuts[1:].tolist()) if e - s > 1
                    for row in links(keys[s, 1], keys[s, 2] == keys[s, 3], ids[s:e], np.asarray(near[s:e].flatten()).reshape(e - s, -1),
                                     copies[s:e], side[s:e], _vectors(embedding[s:e]))]
            columns = zip(*rows) if rows else ((), (), ())
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["vec_id", "n", "low"])

        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            last = [table.column(c)[-1].as_py() for c in ("list", "pivots", "a", "b")]
            same = np.logical_and.reduce([table.column(c).to_numpy() == v for c, v in zip(("list", "pivots", "a", "b"), last)])
            whole = int(np.argmax(same))
            if whole:
                yield found(table.slice(0, whole))
            held = table.slice(whole).to_batches()
        if held:
            yield found(pa.Table.from_batches(held))

    return members.mapInArrow(run, "vec_id long, n long, low long")


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: direct links and component of every vector.

    ``embeddings`` has ``vec_id`` (unique), ``embedding`` and ``label``; other
    columns are ignored.  Vectors of one length with equal, non-NULL labels and
    a cosine of LINK or more are linked; every link reported is checked, and pairs that
    share too few of their nearest pivots are missed, about 1 - RECALL of those at LINK.  Vectors that
    are NULL or zero, or hold NULL or non-finite values, link with nothing.
    Equal vectors are one node with copies.  Each length has an index of its own,
    fitted on about SAMPLE vectors picked by a hash; all vectors are indexed.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "pivots")
    # With its length in the label, a vector only meets others of that length.
    label = F.concat(F.size("embedding").cast("string"), F.lit(" "), F.col("label").cast("string"))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"),
                                F.col("embedding").cast("array<double>").alias("embedding"))
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    sound = F.coalesce(F.col("label").isNotNull()
                       & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    sized = vectors.where(sound).select("vec_id", "label", "embedding", F.size("embedding").alias("length"), F.xxhash64("vec_id").alias("hash"))
    picked = F.pmod("hash", F.lit(1 << 30)) * F.col("count") < F.lit(SAMPLE << 30)
    # A vector's label has so many vectors, on average over all vectors of a length.
    counts = sized.groupBy("length", "label").count().groupBy("length").agg(
        F.sum("count").alias("count"), (F.sum(F.col("count").cast("double") * F.col("count")) / F.sum("count")).alias("others"))
    sample: dict[int, list] = {}
    others: dict[int, float] = {}
    for r in sorted(sized.join(F.broadcast(counts), "length").where(picked).collect(), key=lambda r: (r.hash, r.vec_id)):
        sample.setdefault(r.length, []).append(r.embedding)
        others[r.length] = r.others
    if not sample:
        return alone
    indexes = {length: fit_index(np.array(rows), others[length]) for length, rows in sample.items()}
    classes = scratch.save(described(vectors.where(sound).groupBy("label", "embedding")
                                     .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), indexes))
    lists = classes.select("label", "vec_id", F.explode("lists").alias("pivots"))
    sizes = lists.groupBy("label", "pivots").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("size")) \
        .where("size > 1").drop("size")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    placed = (lists.join(sizes, ["label", "pivots"]).withColumn("side", block)
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
              .select(F.xxhash64("label").alias("list"), "pivots", "vec_id", "side",
                      F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
              .join(classes.select("vec_id", "copies", "near", "embedding"), "vec_id"))
    key = ["list", "pivots", "a", "b"]
    links = scratch.save(compare_lists(placed.repartition(*key).sortWithinPartitions(*key),
                                        {length: index.shared for length, index in indexes.items()}))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(links, "vec_id", "low")
    known = (classes.select("label", "embedding", "vec_id", "copies").join(counts, "vec_id", "left")
             .join(groups, F.col("vec_id") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    linked = vectors.where(sound).join(known, ["label", "embedding"]) \
        .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return linked.unionByName(vectors.where(~sound).select("vec_id").withColumns(
        {"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id"), "kept": F.lit(True)}))
