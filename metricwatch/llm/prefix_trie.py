"""The trie of conversations that start alike, and what a cache of their shared turns would save."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.ordered import running, steps_to_end
from metricwatch.llm.scratch import Scratch

#: Ids that are joined into one text before a node's texts are digested in order.
IDS_TOGETHER = 4096
NODE = ["depth", "key_a", "key_b"]


def prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, key_a, key_b, up_a, up_b, n_bytes)``: every first turns of every conversation.

    Equal sequences of turns have equal keys: the exclusive or of two 64-bit
    hashes of each turn with its position.  ``up_a`` and ``up_b`` are the keys
    of the sequence without its last turn.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    placed = running(turns, ["conv_id"], ["turn", "role", "text"], {"depth": F.lit(1)})
    hashed = placed.select("conv_id", "depth", F.xxhash64("depth", "role", "text").alias("a"),
                           F.xxhash64("text", "role", "depth").alias("b"), F.octet_length("text").alias("n_bytes"))
    keyed = running(hashed, ["conv_id"], ["depth"], xors={"key_a": F.col("a"), "key_b": F.col("b")})
    return keyed.select("conv_id", *NODE, F.col("key_a").bitwiseXOR(F.col("a")).alias("up_a"),
                        F.col("key_b").bitwiseXOR(F.col("b")).alias("up_b"), "n_bytes")


def _siblings(nodes: DataFrame) -> DataFrame:
    """Every node below the root with its parent's ``conv_id`` and its place among its siblings, from 1.

    A parent is put in front of its children and passes its id on along the
    running sums, so a node with many children needs no join on its key.
    """
    parents = nodes.select(F.col("depth").alias("up_depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"),
                           F.lit(0).alias("child"), "conv_id")
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("up_depth"), "up_a", "up_b", F.lit(1).alias("child"),
                                               "conv_id", *NODE, "n_convs", "n_bytes")
    family = running(parents.unionByName(children, allowMissingColumns=True), ["up_depth", "up_a", "up_b"], ["child", "conv_id"],
                     {"place": F.col("child"), "parent_conv_id": F.when(F.col("child") == 0, F.col("conv_id")).otherwise(0)})
    return family.where("child = 1").select("conv_id", *NODE, "n_convs", "n_bytes", "parent_conv_id", "place")


def _enter(conv_id: str, depth: Column | str = "depth") -> Column:
    return F.concat_ws(" ", F.lit("in"), F.col(conv_id).cast("string"), (F.col(depth) if isinstance(depth, str) else depth).cast("string"))


def _leave(conv_id: str, depth: Column | str = "depth") -> Column:
    return F.concat(F.lit("out"), F.substring(_enter(conv_id, depth), 3, 100))


def euler_tour(nodes: DataFrame) -> DataFrame:
    """Links ``(at, next, steps)`` of the tour that enters and leaves every node, its children in between by ``conv_id``."""
    below = nodes.where("depth > 0")
    up = F.col("depth") - 1
    down = below.where("place = 1").select(_enter("parent_conv_id", up).alias("at"), _enter("conv_id").alias("next"))
    turn_back = nodes.where("n_children = 0").select(_enter("conv_id").alias("at"), _leave("conv_id").alias("next"))
    following = below.select("parent_conv_id", "depth", (F.col("place") - 1).alias("place"), F.col("conv_id").alias("sibling"))
    onward = below.join(following, ["parent_conv_id", "depth", "place"], "left").select(
        _leave("conv_id").alias("at"),
        F.when(F.col("sibling").isNotNull(), _enter("sibling")).otherwise(_leave("parent_conv_id", up)).alias("next"))
    end = nodes.where("depth = 0").select(_leave("conv_id").alias("at"), F.lit(None).cast("string").alias("next"))
    return down.unionByName(turn_back).unionByName(onward).unionByName(end).withColumn("steps", F.lit(1).cast("long"))


def _id_digests(last: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of the conversations that end there, in order and joined by commas."""
    packed = last.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("pack")) \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, sha256(ids.encode())
            if done:
                yield pa.record_batch([pa.array(column) for column in zip(*done)], names=[*NODE, "ends_sha256"])
                done = []
        if node:
            yield pa.record_batch([pa.array([value]) for value in (*node, state.hexdigest())], names=[*NODE, "ends_sha256"])

    return packed.repartition(*NODE).sortWithinPartitions(*NODE, "pack").select(*NODE, "ids") \
        .mapInArrow(digest, "depth long, key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on, with totals over all that continue it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, and so are rows without a ``conv_id``.  Turns are ordered by
    ``turn``, NULL first, then by role and text; repeated rows are turns of
    their own.  NULL roles and texts are empty.  ``conversations`` names ids
    (``conv_id``) that count even without turns.  Without any conversation
    the result is empty.

    Returns ``conv_id`` (the smallest that starts so; with ``depth`` it names
    the node), ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children from here down),
    ``saved_tokens`` (the bytes of the turns from here down that a cache need
    not read again) and ``ends_sha256`` (a digest of the ids that end here).
    """
    scratch = Scratch(turns.sparkSession, "trie")
    starts = scratch.save(prefixes(turns))
    ids = starts.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")))
    empty = ids.distinct().select("conv_id", *(F.lit(0).cast("long").alias(c) for c in (*NODE, "up_a", "up_b", "n_bytes")))
    starts = starts.unionByName(empty)
    nodes = scratch.save(starts.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b")))
    below = scratch.save(_siblings(nodes))
    root = nodes.where("depth = 0").select("conv_id", *NODE, "n_convs", "n_bytes")
    children = below.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count("*").alias("n_children"))
    nodes = scratch.save(below.unionByName(root, allowMissingColumns=True).join(children, ["conv_id", "depth"], "left")
                         .fillna(0, "n_children"))
    entered = nodes.select(_enter("conv_id").alias("at"), "*", F.lit(1).alias("sign"),
                           (F.col("n_children") == 0).cast("long").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    left = nodes.select(_leave("conv_id").alias("at"), "conv_id", "depth", F.lit(-1).alias("sign"))
    tour = entered.unionByName(left, allowMissingColumns=True).join(steps_to_end(euler_tour(nodes)), "at").drop("at")
    # Counted from the tour's end: what lies between leaving and entering a node is its subtree.
    counted = running(tour, [], ["steps"], {"leaves": F.coalesce("leaf", F.lit(0)), "savings": F.coalesce("saved", F.lit(0))})
    kept = ["key_a", "key_b", "parent_conv_id", "n_convs", "n_children"]
    trie = counted.groupBy("conv_id", "depth").agg(
        *(F.max(c).alias(c) for c in kept), F.sum(F.col("sign") * F.col("leaves")).alias("n_leaves"),
        F.sum(F.col("sign") * F.col("savings")).alias("saved_tokens"))
    last = starts.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    return trie.join(_id_digests(last), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
