"""SimHash fingerprints and near-duplicate groups found with covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.components import connected_components
from metricwatch.llm.scratch import Scratch

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time, so that a long text needs little memory.
COUNTED_AT_ONCE = 1 << 16
#: Fingerprints that are compared pair by pair when they share a bucket; larger buckets are grouped by finer keys.
PAIRED_BUCKET = 64


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 for a text without words.

    ``A`` to ``Z`` count as lower case.  Words end at ASCII white space.  A
    text with fewer words than ``shingle`` is one shingle.  A bit is set when
    over half of the shingles, repeats counted, have it set in their XXH64.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))), np.uint64,
                         len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start:start + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` of every document, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides every difference between any two numbers that differ in ``radius`` bits or fewer.

    Bit i has the code ``i mod m + 1`` with m = 2^(radius+1) - 1; mask v keeps
    the bits whose code has an odd number of ones in common with v.  For any
    ``radius`` codes some v from 1 to m is even with all of them.
    """
    last = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % last + 1) & v).bit_count() % 2) for v in range(1, last + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` which differ in ``radius`` bits or fewer.

    Every pair that close shares a bucket of some mask.  Small buckets are
    compared pair by pair.  In large ones, fingerprints are grouped by what
    remains after clearing each choice of ``radius`` hidden bits: members of
    such a group are all close, and linking them to the smallest keeps them
    connected without forming their pairs.
    """
    masks = covering_masks(radius)
    keys = codes.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in masks)))
                        .alias("mask", "kept"))
    sizes = keys.groupBy("mask", "kept").agg(F.count("*").alias("size")).where("size > 1")
    shared = keys.join(sizes, ["mask", "kept"])
    small = shared.where(F.col("size") <= PAIRED_BUCKET)
    pairs = (small.select("mask", "kept", F.col("bits").alias("a"))
             .join(small.select("mask", "kept", F.col("bits").alias("b")), ["mask", "kept"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
             .select("a", "b"))
    clears = [F.array(*(F.lit(_signed(~sum(1 << i for i in some) & ((1 << BITS) - 1)))
                        for some in combinations([i for i in range(BITS) if not mask >> i & 1], radius)))
              for mask in masks]
    finer = (shared.where(F.col("size") > PAIRED_BUCKET)
             .select("bits", F.explode(F.element_at(F.array(*clears), F.col("mask") + 1)).alias("clear"))
             .withColumn("rest", F.col("bits").bitwiseAND(F.col("clear"))))
    hubs = finer.groupBy("clear", "rest").agg(F.min("bits").alias("b"), F.count("*").alias("n")).where("n > 1")
    grouped = finer.join(hubs, ["clear", "rest"]).where("bits != b").select(F.col("bits").alias("a"), "b")
    return pairs.unionByName(grouped)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Near-duplicate component of every document: ``(doc_id, fingerprint, component_id)``.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Fingerprints of ``radius`` or fewer differing bits link their documents,
    and ``component_id`` is the smallest ``doc_id`` reachable over links.
    Documents without words, NULL texts included, have fingerprint 0 and link
    like any other.  Equal fingerprints are one node, so copies form no pairs.
    A repeated row keeps its copies; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(fingerprints(docs, shingle))
    codes = scratch.save(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    first = codes.select(F.col("bits").alias("code"), "first_id")
    links = near_links(codes, radius)
    ends = (links.join(first.select(F.col("code").alias("a"), F.col("first_id").alias("a_id")), "a")
            .join(first.select(F.col("code").alias("b"), F.col("first_id").alias("b_id")), "b"))
    found = connected_components(ends, "a_id", "b_id")
    groups = codes.join(found, codes.first_id == found.node, "left") \
        .select("bits", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate component, with all its columns."""
    kept = near_duplicates(docs, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
