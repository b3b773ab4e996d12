"""Mix sources to target weights by fitting each source's word budget with whole documents."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: A source is repeated at most so often.
MOST_PASSES = 2
#: Average documents whose words are left to the knapsack: first so many, then more if the budget is not met.
LEFT_TO_KNAPSACK = (4, 16, 64)
#: Documents of one length that are ranked in one group.
RANKED_TOGETHER = 10_000


def share_out(sizes: list[int], weights: list[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and what is over goes to the others by weight."""
    shares = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight >= most * sizes[i]]
        if not full:
            for i in open_:
                shares[i] = left * weights[i] / weight
            break
        for i in full:
            shares[i] = float(most * sizes[i])
            left -= shares[i]
        open_ = [i for i in open_ if i not in full]
    return shares


def fit_budget(lengths: list[int], counts: list[int], budget: int, seed: int = 42) -> list[int]:
    """How many documents of each length to take so that their words come as near below ``budget`` as they can.

    From the longest to the shortest, every length gives its even share of
    the words still wanted.  A part of a document is rounded by a seeded draw,
    and the shorter lengths make up for it, so rare lengths are taken as often
    as common ones.  About four documents' words are left to a bounded
    knapsack, which finds the nearest sum that the other documents can reach.
    Where that falls short of the budget, more documents' words are left to it.
    """
    if budget >= sum(length * n for length, n in zip(lengths, counts)):
        return list(counts)
    tries = []
    for left_over in LEFT_TO_KNAPSACK:
        taken = _draw_and_fill(lengths, counts, budget, left_over, seed)
        tries.append((budget - sum(length * n for length, n in zip(lengths, taken)), left_over, taken))
        if tries[-1][0] == 0:
            break
    return min(tries)[2]


def _draw_and_fill(lengths: list[int], counts: list[int], budget: int, left_over: int, seed: int) -> list[int]:
    """Draw even shares of all but ``left_over`` documents' words of the budget and fill the rest by a knapsack."""
    words = sum(length * n for length, n in zip(lengths, counts))
    draw = random.Random(seed)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    taken = [0] * len(lengths)
    spare = min(budget, left_over * words // sum(counts))
    left, rest = budget - spare, words
    for i in order:
        share = int(counts[i] * left / rest + draw.random())
        rest -= lengths[i] * counts[i]
        # Shorter documents may not suffice for what is left.
        least = -((rest - left) // lengths[i])
        taken[i] = min(max(share, least), counts[i], left // lengths[i])
        left -= taken[i] * lengths[i]
    left += spare
    # Bit s of a set stands for the sum s; binary multiples of a length cover every count of it.
    mask = (1 << left + 1) - 1
    sums, steps = 1, []
    for i in order:
        spare, size = min(counts[i] - taken[i], left // lengths[i]), 1
        while spare > 0 and not sums >> left & 1:
            size = min(size, spare)
            steps.append((i, size, sums))
            sums |= sums << size * lengths[i] & mask
            spare -= size
            size *= 2
    best = sums.bit_length() - 1
    for i, size, before in reversed(steps):
        if not before >> best & 1:
            best -= size * lengths[i]
            taken[i] += size
    return taken


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """``(source, source_size, target)`` with weights given in turn to the sources in code point order, NULL last.

    ``sizes`` has one row per source; the list of sources, but nothing of
    their documents, is handled on the driver.
    """
    rows = sorted(((r.source, int(r.source_size)) for r in sizes.collect()),
                  key=lambda r: (r[0] is None, (r[0] or "").encode()))
    targets = share_out([n for _, n in rows], [weights[i % len(weights)] for i in range(len(rows))],
                        share * sum(n for _, n in rows))
    return sizes.sparkSession.createDataFrame([(s, n, t) for (s, n), t in zip(rows, targets)],
                                              "source string, source_size long, target double")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, seed: int = 42) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)``: how often the mix repeats every document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  A document's size is its number of words, 0 for a NULL text.
    The mix has ``share`` times the words of all documents, split over the
    sources by ``weights``, at most twice a source's own size each.  A source
    is taken whole as often as its target allows; for the rest of the target,
    documents are counted by exact length, ``fit_budget`` picks how many of
    each length to take by seeded draws, and a seeded hash of ``doc_id`` picks
    which.
    Documents of size 0 are not taken.  Repeated rows of a document are
    documents of their own.  Equal input gives equal results.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    found = scratch.save(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    lengths = found.groupBy("source", "size").agg(F.count("*").alias("n"))
    sources = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, share)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        size, target = int(rows.source_size.iloc[0]), float(rows.target.iloc[0])
        passes = min(MOST_PASSES, int(target // size))
        extra = fit_budget(rows["size"].tolist(), rows.n.tolist(), round(target) - passes * size, seed) \
            if passes < MOST_PASSES else [0] * len(rows)
        return rows.assign(passes=passes, extra=extra)[["source", "size", "n", "source_size", "target", "passes", "extra"]]

    plan = scratch.save(
        lengths.alias("l").where("size > 0").join(sources.alias("s"), F.expr("l.source <=> s.source"))
        .select("l.source", "size", "n", "source_size", "target").groupBy("source")
        .applyInPandas(fit, "source string, size long, n long, source_size long, target double, passes int, extra long"))
    # Long groups are cut into parts by hash; running counts tell which parts are taken whole and which one is ranked.
    same = F.expr("d.source <=> p.source AND d.size = p.size")
    part = F.floor(F.pmod("hash", F.lit(1 << 30)) * F.ceil(F.col("n") / RANKED_TOGETHER) / (1 << 30))
    dealt = (found.withColumn("hash", F.xxhash64("doc_id", F.lit(seed))).alias("d").join(plan.alias("p"), same)
             .select("doc_id", "d.source", "d.size", "hash", "source_size", "target", "passes", "extra", part.alias("part")))
    key = ["source", "size"]
    before = (dealt.groupBy(*key, "part").agg(F.count("*").alias("m"))
              .withColumn("before", F.sum("m").over(Window.partitionBy(*key).orderBy("part")) - F.col("m")))
    ranked = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*key, "part").orderBy("hash", "doc_id"))).alias("d")
              .join(before.alias("b"), F.expr("d.source <=> b.source AND d.size = b.size AND d.part = b.part"))
              .select("d.*", "before"))
    copies = F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("int")
    taken = ranked.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
    empty = found.where("size = 0").alias("d").join(F.broadcast(sources).alias("s"), F.expr("d.source <=> s.source")) \
        .select("doc_id", "d.source", "size", "source_size", "target", F.lit(0).alias("copies"))
    return taken.unionByName(empty).withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, seed: int = 42) -> DataFrame:
    """The documents of the mix with all their columns, each as many times as the mix repeats it."""
    copies = mix_sources(docs, weights, share, seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # A document's columns travel as one, so none can clash with the number of copies.
    return (docs.select("doc_id", F.struct("*").alias("document")).join(copies, "doc_id")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))
