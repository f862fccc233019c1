"""Mix sources to target weights within a word budget."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.common import TOKEN, with_outputs
from layercake.session import materialize

#: Documents of one source and length are dealt into this many bins, so that no bin is large.
BINS = 4096
#: The last words of a source's budget are met exactly, by trying sums of document lengths.
KNAPSACK_WORDS = 200_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: int) -> DataFrame:
    """Target words per source: ``share`` of all words split by weight.

    Sources in ascending order of ``origin`` take ``weights`` in turn. No target exceeds ``most``
    times its source's ``source_size``; what such a source leaves goes to the others by weight.
    Takes and returns one row per source.
    """
    turn = (F.pmod(F.row_number().over(Window.orderBy("origin")) - 1, F.lit(len(weights))) + 1).cast("int")
    sized = sizes.select(
        "origin", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * most).cast("double").alias("limit"))
    # As the words per unit of weight rise, sources reach their limits in this order.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "origin")
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = sized.withColumn("level", (F.sum("source_size").over(everything) * share - full) / open_weight)
    # The first source that stays below its limit sets the level for all that follow.
    below = F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))
    level = F.first(below, ignorenulls=True).over(everything)
    return levels.select("origin", "source_size", F.coalesce(F.least("limit", F.col("weight") * level), "limit").alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget``, or to
    the nearest reachable sum below it.

    A bounded-knapsack table over the lengths settles the last ``KNAPSACK_WORDS`` of the budget,
    or twice the longest document if that is more. What exceeds them is filled beforehand, with
    an even share of every length and then one more document of each from the longest down.
    """
    if budget >= int((lengths * counts).sum()):
        return counts.astype(np.int64)
    room = max(KNAPSACK_WORDS, 2 * int(lengths.max()))
    filled, total = max(0, budget - room), int((lengths * counts).sum())
    taken = np.array([int(c) * filled // total for c in counts], np.int64)
    rest = max(0, budget) - int((lengths * taken).sum())
    order = np.argsort(-lengths)
    for i in order:
        if rest > room and lengths[i] > 0 and taken[i] < counts[i]:
            taken[i] += 1
            rest -= int(lengths[i])
    # Bit s of a table row says that the lengths up to that row can sum to s.
    items, rows = [], [1]
    within = (1 << (rest + 1)) - 1
    for i in order[::-1]:
        if rows[-1] >> rest & 1:
            break
        length, spare, bundle = int(lengths[i]), int(counts[i] - taken[i]), 1
        spare = min(spare, rest // length) if length else 0
        while spare > 0:
            n = min(bundle, spare)
            items.append((i, n))
            rows.append((rows[-1] | rows[-1] << (n * length)) & within)
            spare, bundle = spare - n, bundle * 2
    left = rows[-1].bit_length() - 1
    for (i, n), row in zip(items[::-1], rows[-2::-1], strict=True):
        if not row >> left & 1:
            taken[i] += n
            left -= n * int(lengths[i])
    return taken


def _plan_source(histogram: pd.DataFrame) -> pd.DataFrame:
    """Whole passes over a source and, per length, how many documents to take once more."""
    h = histogram.sort_values("size")
    budget, total = int(round(h["target"].iloc[0])), int(h["source_size"].iloc[0])
    passes = budget // total if total else 1
    extra = fit_budget(h["size"].to_numpy(np.int64), h["n"].to_numpy(np.int64), budget - passes * total)
    return h.assign(passes=passes, extra=extra).drop(columns="n")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, seed: int = 0,
                text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``times`` (0 to ``most``) to every document.

    ``times`` is how often the mix takes the document. Targets follow :func:`source_targets`.
    A source is taken whole as often as it fits its target; the words still missing come
    from a subset of its documents whose lengths sum to them (:func:`fit_budget`). Only the
    counts of documents per source and length are needed for that, and the seed decides which
    documents of a length are taken, the same ones in every run.

    NULL sources form one source, after all others; NULL and empty texts have size 0. Rows
    that repeat both id and text count separately. Input columns named like an output are
    replaced.
    """
    origin = F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))
    chance = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = docs.select(F.struct("*").alias("row"), origin.alias("origin"), word_count(text).alias("size"), chance.alias("chance"))
    rows = rows.withColumn("bin", F.pmod("chance", F.lit(BINS)))

    bins = materialize(rows.groupBy("origin", "size", "bin").agg(F.count("*").alias("n")))
    lengths = bins.groupBy("origin", "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("origin").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    plan = lengths.join(source_targets(sizes, weights, share, most), "origin").groupBy("origin").applyInPandas(
        _plan_source, "origin string, size long, source_size long, target double, passes long, extra long")
    # Bins are taken whole in turn; only the bin where the count is reached ranks its documents.
    ahead = F.sum("n").over(Window.partitionBy("origin", "size").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    planned = bins.withColumn("ahead", F.coalesce(ahead, F.lit(0))).join(plan, ["origin", "size"]).withColumn(
        "wanted", F.col("extra") - F.col("ahead")).drop("n", "ahead", "extra")
    rank = F.row_number().over(Window.partitionBy("origin", "size", "bin").orderBy("chance"))
    out = rows.join(planned, ["origin", "size", "bin"]).withColumn("rank", rank).withColumn(
        "times", (F.col("passes") + (F.col("rank") <= F.col("wanted")).cast("int")).cast("int"))
    return with_outputs("row", out, ["size", "source_size", "target", "times"], docs)
