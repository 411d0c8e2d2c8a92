"""Mixing sources to target weights by fitting each source's word budget.

Sources share the corpus's total size by weight, none getting more than
``MOST_REPEATS`` times what it has. A source whose target is above its size is
taken whole as often as fits; what remains of the target is a subset-sum
problem: which documents add up to it? Documents of one length are alike, so it
is solved on counts per exact length. Each length first gives its proportional
share, and a bounded-knapsack program over the lengths left fits what is still
missing. Which documents of a length are taken then follows a seeded hash.

Only counts leave the documents: the tables in between hold at most one row per
source and length, or per source, length and 256th of the hash range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from rollcall.sources.staging import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3

#: Budget, in words, that the knapsack program covers at most; larger remains are
#: first brought down to it, longest documents first.
PROGRAM_WORDS = 1 << 16

#: Up to this many cutoff rows (about 100 bytes each) are sent to every executor.
BROADCAST_ROWS = 1_000_000

SLICES = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come near ``budget``.

    ``lengths`` are distinct and positive, ``budget`` is at most the words there are.
    """
    total = int(lengths @ counts)
    if total == 0 or budget <= 0:
        return np.zeros_like(counts)
    take = np.array([int(c) * budget // total for c in counts], counts.dtype)
    left, spare = budget - int(lengths @ take), counts - take
    for k in np.argsort(-lengths):
        if left <= PROGRAM_WORDS:
            break
        n = min(int(spare[k]), (left - PROGRAM_WORDS) // int(lengths[k]) + 1, left // int(lengths[k]))
        take[k], spare[k], left = take[k] + n, spare[k] - n, left - n * int(lengths[k])
    # first[s]: the item that first made the sum s; items are 1, 2, 4, ... documents of a length.
    room = left + int(lengths.min())  # one shortest document may go beyond the budget
    reached, first, items = np.zeros(room + 1, bool), np.full(room + 1, -1, np.int64), []
    reached[0] = True
    for k in np.argsort(lengths):
        n, size = min(int(spare[k]), room // int(lengths[k])), 1
        while n > 0 and not reached[left]:
            size = min(size, n)
            step = size * int(lengths[k])
            new = np.flatnonzero(reached[:room + 1 - step] & ~reached[step:]) + step
            reached[new], first[new] = True, len(items)
            items.append((k, size))
            n, size = n - size, size * 2
        if reached[left]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        k, size = items[first[at]]
        take[k], at = take[k] + size, at - size * int(lengths[k])
    return take


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Each source's ``source_size`` and ``target``, from rows of ``source`` and ``size``.

    Sources weigh ``weights`` in turn, in code-point order with null last. Words a
    capped source can't use go to the others by weight. That ends where every
    uncapped source gets the same words per weight, so sources are sorted by the
    level at which they reach their cap and one running sum finds the level that
    spends everything. One row per source passes through the window's task.
    """
    place = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*map(F.lit, weights))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(cycle, (F.row_number().over(place) - 1) % len(weights) + 1))
              .withColumn("cap", F.lit(MOST_REPEATS) * F.col("source_size"))
              .withColumn("cap_level", F.col("cap") / F.col("weight")))
    by_level = Window.orderBy("cap_level", F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    before, after = (Window.unboundedPreceding, -1), (Window.currentRow, Window.unboundedFollowing)
    # The level if exactly the sources before this row are capped. The first row whose
    # own cap is not below it, which has the highest such level, spends everything.
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(by_level.rowsBetween(*before)), F.lit(0)))
             / F.sum("weight").over(by_level.rowsBetween(*after)))
    return (totals.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap_level"), F.col("level"))).over(whole))
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target")))


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size").reset_index(drop=True)
    total, target = int(rows.source_size.iloc[0]), float(rows.target.iloc[0])
    whole = int(target // total) if total else 1
    some = rows["size"] > 0
    rows["chosen"] = 0
    rows.loc[some, "chosen"] = fit_budget(
        rows.loc[some, "size"].to_numpy(), rows.loc[some, "n"].to_numpy(), min(round(target) - whole * total, total))
    return rows[["source", "size", "chosen"]].assign(whole=whole, source_size=total, target=target)


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """``docs`` with what the mix takes of each row, in one added struct column ``mix``.

    Its fields are ``size`` (words), ``source_size``, ``target`` and ``copies``:
    how often the document is in the mix, 0 to ``MOST_REPEATS``. A null text has no
    words, documents without words are taken once per whole round of their source,
    and null is a source like any other. Rows that repeat a ``doc_id`` with the same
    size and source share one place in the seeded order and are taken together.
    ``docs`` needs ``doc_id``, ``text`` and ``source``; it is returned row by row,
    so all its columns stay as they are (an own column ``mix`` is replaced).
    """
    spark = docs.sparkSession
    size, order = word_count(F.col("text")), F.xxhash64(F.lit(seed), "doc_id")
    slice_ = F.shiftright("order", 56)  # order falls into SLICES ranges of equal width
    narrow = stored(docs.select("source", size.alias("size"), order.alias("order")), "mix-sizes")

    group = ["source", "size"]
    lengths = narrow.groupBy(*group).agg(F.count("*").alias("n"))
    targets = source_targets(narrow, weights)
    per_source = lengths.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    plan = stored(per_source.drop("of").groupBy("source").applyInPandas(
        _fit, "source string, size long, chosen long, whole int, source_size long, target double"), "mix-plan")
    plan = plan.select(*(F.col(c).alias(f"_{c}") for c in plan.columns))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))

    # Of a source's documents of one length, the first ``chosen`` in seeded order are
    # taken. Counts per slice tell in which slice the last one lies; only that
    # slice's documents are ranked.
    slices = narrow.groupBy(*group, slice_.alias("slice")).agg(F.count("*").alias("n"))
    running = Window.partitionBy(*group).orderBy("slice")
    edge = (slices.withColumn("upto", F.sum("n").over(running)).join(plan, same)
            .filter((F.col("upto") - F.col("n") < F.col("_chosen")) & (F.col("_chosen") <= F.col("upto")))
            .select("_source", "_size", F.col("slice").alias("_slice"),
                    (F.col("_chosen") - F.col("upto") + F.col("n")).alias("_rank")))
    rank = F.row_number().over(Window.partitionBy(*group, slice_).orderBy("order"))
    last = (narrow.join(edge, same & (slice_ == F.col("_slice"))).withColumn("rank", rank)
            .filter("rank = _rank").select(F.col("source").alias("at_source"), F.col("size").alias("at_size"),
                                           F.col("order").alias("last")))
    cut = plan.join(last, F.col("_source").eqNullSafe(F.col("at_source")) & (F.col("_size") == F.col("at_size")), "left")
    cut = stored(cut.drop("at_source", "at_size"), "mix-cutoffs")
    few = cut.count() <= BROADCAST_ROWS
    cut = cut.select(F.struct(*cut.columns).alias("_mix_cut"))

    of = F.col("_mix_cut")
    copies = of["_whole"] + F.coalesce((order <= of["last"]).cast("int"), F.lit(0))
    return (docs.drop("mix").join(F.broadcast(cut) if few else cut,
                                  F.col("source").eqNullSafe(of["_source"]) & (size == of["_size"]))
            .withColumn("mix", F.struct(of["_size"].alias("size"), of["_source_size"].alias("source_size"),
                                        of["_target"].alias("target"), copies.alias("copies")))
            .drop("_mix_cut"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each row of ``mix``'s result as often as its ``copies`` say."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))).alias("_copy")
    return mixed.select("*", times).drop("_copy", "mix")


def mixed_corpus(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with all their own columns."""
    own = docs.withColumnsRenamed({c: f"_own_{c}" for c in ("mix", "_copy")})
    return repeated(mix(own, weights, seed)).select(*own.columns).toDF(*docs.columns)
