"""Near-duplicates by the share of common word shingles, found through tensored MinHash tables.

Two documents are linked if the shingle sets of both overlap by a given percentage
of their union. Documents are only compared if some table files them under one key.
A table's key takes six minhashes, and hundreds of tables are needed to miss next to
no link. Computing six new minhashes for every table would dominate the cost, so keys
are tensored: there are two small collections of half keys of three minhashes each,
and every pair of halves, one of each collection, is the key of one table. Thirteen
halves on each side, 78 minhashes, thus serve 169 tables.

Half keys that a document shares with no other can't be part of a shared key, so most
documents leave before any table is filled. Documents of one key are compared in pairs
on their full sets. Where a key holds very many, its members are linked to one of them
first; only those that don't end up in the group's largest component are compared with
all others, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from rollcall.llm.components import components
from rollcall.sources.staging import stored

#: Minhashes in a half key.
HALF = 3

#: Chance at most to miss two documents that are just similar enough.
MISSED = 1e-5

#: Documents of one key that are compared pair by pair at most.
PAIRED = 64

#: Documents, and shingles, in a block of a larger group on average.
BLOCK, BLOCK_SHINGLES = 512, 2_000_000

#: Up to this many document numbers are sent to every executor.
BROADCAST_IDS = 2_000_000

#: Words whose hashes a worker remembers at most; beyond it, it starts afresh.
REMEMBERED_WORDS = 700_000

#: Shingles hashed, and columns compared, at once.
SLICE = 2048

ROWS = 256


def halves_per_side(percent: int) -> int:
    """Half keys that each collection needs for documents with ``percent`` of common shingles."""
    return math.ceil(math.log(MISSED / 2) / math.log(1 - (percent / 100) ** HALF))


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_words = _Words()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def shingles(text: bytes | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words; a shorter text is one shingle, none if it has no words."""
    words = text.lower().split() if text else []
    if len(_words) > REMEMBERED_WORDS:
        _words.clear()
    hashes = np.fromiter(map(_words.__getitem__, words), "u8", len(words))
    n = min(n, len(words))
    if not n:
        return hashes
    found = np.full(len(words) - n + 1, n, "u8")
    for k in range(n):
        found = _mixed(found * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(words) - n + 1 + k])
    return np.unique(found)


def half_keys(found: np.ndarray, per_side: int) -> np.ndarray:
    """Half keys of a shingle set; the last bit tells the collection."""
    factors = np.random.default_rng(1).integers(0, 2**63, (2, 2 * per_side * HALF, 1), "u8") * np.uint64(2) + np.uint64(1)
    low = np.full(factors.shape[1], 2**64 - 1, "u8")
    for at in range(0, len(found), SLICE):
        low = np.minimum(low, (found[at:at + SLICE] * factors[0] + factors[1]).min(1))
    keys = np.arange(2 * per_side, dtype="u8")  # which half, so that different ones never meet
    for k in range(HALF):
        keys = _mixed(keys * np.uint64(0xD6E8FEB86659FD93) + low[k::HALF])
    return keys & ~np.uint64(1) | np.arange(2 * per_side, dtype="u8") % np.uint64(2)


def _set_id(found: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view("i8"))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view("i8"))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _signed(np.concatenate([np.zeros(0, "u8"), *arrays])))


def _sets(n: int, per_side: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text the number of its shingle set and its size, with its half keys or else the shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            found = [shingles(x, n) for x in batch.column(1).cast(pa.binary()).to_pylist()]
            ids = pa.array([_set_id(x) if len(x) else None for x in found], pa.int64())
            sizes = pa.array([len(x) for x in found], pa.int64())
            values = found if per_side is None else [half_keys(x, per_side) if len(x) else x for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, sizes, _lists(values)],
                                             ["doc_id", "set_id", "n_shingles", "found"])
    return run


def _tables(classes: DataFrame) -> DataFrame:
    """``key``, ``set_id`` and ``n_shingles`` of each table entry whose two halves are shared by other sets."""
    halves = classes.select("set_id", "n_shingles", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    kept = stored(halves.join(shared, "half").groupBy("set_id", "n_shingles").agg(F.collect_list("half").alias("halves")),
                  "minhash-halves")
    side = lambda odd: F.explode(F.filter("halves", lambda half: half.bitwiseAND(F.lit(1)) == odd))
    return (kept.select("set_id", "n_shingles", "halves", side(0).alias("left"))
            .select("set_id", "n_shingles", "left", side(1).alias("right"))
            .select(F.xxhash64("left", "right").alias("key"), "set_id", "n_shingles"))


def _alike(common: object, a: object, b: object, percent: int) -> object:
    """Whether ``common`` is ``percent`` of the union of two sets of sizes ``a`` and ``b``."""
    return 100 * common >= percent * (a + b - common)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common shingles of each set of ``left`` with each of ``right``."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.int64)
    for at in range(0, len(both), SLICE):
        some = both[at:at + SLICE]
        marks = []
        for sets in (left, right):
            mark = np.zeros((len(sets), len(some)), np.float32)
            for row, values in zip(mark, sets):
                part = values[np.searchsorted(values, some[0]):np.searchsorted(values, some[-1], "right")]
                where = np.searchsorted(some, part)
                row[where[some[where] == part]] = 1
            marks.append(mark)
        total += (marks[0] @ marks[1].T).astype(np.int64)
    return total


def _linked(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links that connect all similar sets of a block with sets of another one."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows.asking], rows[~rows.asking]]
        if not all(map(len, sides)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sets = [[np.asarray(x, "i8").view("u8") for x in side.found] for side in sides]
        sizes = [np.array([*map(len, x)]) for x in sets]
        alike = _alike(_overlaps(*sets), sizes[0][:, None], sizes[1][None, :], percent)
        ids, most = [side.set_id.to_numpy() for side in sides], np.iinfo("i8").max
        low, before = ids[0], None
        while before is None or (low != before).any():  # both sides take the lowest number they are linked to
            before, other = low, np.minimum(np.where(alike, low[:, None], most).min(0), ids[1])
            low = np.minimum(np.where(alike, other[None, :], most).min(1), low)
        return pd.DataFrame({"a": np.concatenate(ids), "b": np.concatenate([low, other])}).query("a != b")
    return run


def _links_of_large_groups(rough: DataFrame, sets: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """Links missing between the sets of each group in ``rough``, given those ``linked`` so far.

    The largest component of a group needs no comparison within itself. All other sets
    are compared with the whole group, both dealt out in blocks.
    """
    now = components(linked).select(F.col("node").alias("set_id"), F.col("component").alias("part"))
    members = stored(rough.join(now, "set_id", "left").join(sets.select("set_id", "n_shingles"), "set_id")
                     .select("group", "set_id", "n_shingles", F.coalesce("part", "set_id").alias("part")), "minhash-groups")
    parts = members.groupBy("group", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    blocks = lambda rows: F.ceil(F.greatest(F.sum(rows) / BLOCK, F.sum(rows * F.col("n_shingles")) / BLOCK_SHINGLES)).cast("int")
    rest = (F.col("part") != F.col("main")).cast("int")
    plan = (members.join(main, "group").groupBy("group", "main")
            .agg(blocks(F.lit(1)).alias("all_blocks"), blocks(rest).alias("rest_blocks")).filter("rest_blocks > 0"))
    dealt = members.join(plan, "group").join(sets.select("set_id", "found"), "set_id")
    own = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ("group", "set_id", "found")
    asking = dealt.filter("part <> main").select(*columns, own("rest_blocks").alias("i"), each("all_blocks").alias("j"), F.lit(True).alias("asking"))
    asked = dealt.select(*columns, each("rest_blocks").alias("i"), own("all_blocks").alias("j"), F.lit(False).alias("asking"))
    return asking.unionByName(asked).groupBy("group", "i", "j").applyInPandas(_linked(percent), "a long, b long")


def _links(docs: DataFrame, classes: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar shingle sets."""
    tables = _tables(classes)
    # Most tables file a group's documents alike; of equal lists one is enough.
    lists = (tables.groupBy("key").agg(F.count("*").alias("n"), F.min("set_id").alias("low"),
                                       F.bit_xor(F.xxhash64("set_id")).alias("mark")).filter("n > 1")
             .groupBy("n", "low", "mark").agg(F.min("key").alias("key")))
    filed = stored(tables.join(lists, "key").select("key", "n", "low", "set_id", "n_shingles"), "minhash-tables")

    large = filed.filter(F.col("n") > PAIRED)
    crowded = not large.isEmpty()
    same_size = 100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")
    few = filed.filter(F.col("n") <= PAIRED)
    apart = F.col("a.set_id") < F.col("b.set_id")
    if crowded:
        rough = stored(components(large.select(F.col("set_id").alias("a"), F.col("low").alias("b")))
                       .select(F.col("node").alias("set_id"), F.col("component").alias("group")), "minhash-crowds")
        few = few.join(rough, "set_id", "left")
        apart &= ~F.coalesce(F.col("a.group") == F.col("b.group"), F.lit(False))
    pairs = few.alias("a").join(few.alias("b"), (F.col("a.key") == F.col("b.key")) & apart & same_size)
    pairs = pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    if crowded:
        pairs = pairs.unionByName(large.filter("set_id <> low").select(F.col("low").alias("a"), F.col("set_id").alias("b")))
    pairs = stored(pairs.distinct(), "minhash-pairs")

    # Shingles are kept for the documents to compare only, one of each set.
    wanted = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    wanted = stored(wanted.join(classes.select("set_id", "first_id"), "set_id"), "minhash-wanted")
    first = wanted.select(F.col("first_id").alias("_first_id")).distinct()
    first = F.broadcast(first) if first.count() <= BROADCAST_IDS else first
    texts = docs.select("doc_id", "text").join(first, F.col("doc_id").eqNullSafe(F.col("_first_id")), "left_semi")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = texts.mapInArrow(_sets(words_per_shingle, None), f"doc_id {kind}, set_id long, n_shingles long, found array<long>")
    sets = stored(sets.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "minhash-sets")

    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("found").alias(f"{name}_found"))
    common = F.size(F.array_intersect("a_found", "b_found"))
    linked = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                    .filter(_alike(common, F.size("a_found"), F.size("b_found"), percent)).select("a", "b"), "minhash-links")
    return linked.unionByName(_links_of_large_groups(rough, sets, linked, percent)) if crowded else linked


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if at least ``percent`` of the distinct shingles in either are
    in both; ``component_id`` is the smallest ``doc_id`` reachable over links. Letters
    A-Z count as lower case, words are split at white space, and a text of fewer words
    is one shingle. Texts that are null, empty or blank have no shingles and are linked
    with nothing. Repeated rows are copies of each other. Rows without ``doc_id`` belong
    to groups but never name them, unless no other row is in the group. Only ``doc_id``
    and ``text`` are read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        _sets(words_per_shingle, halves_per_side(percent)),
        f"doc_id {kind}, set_id long, n_shingles long, found array<long>"), "minhash")
    classes = stored(rows.filter("set_id is not null").groupBy("set_id", "n_shingles")
                     .agg(F.min("doc_id").alias("first_id"), F.any_value("found").alias("halves")), "minhash-classes")
    linked = components(_links(docs, classes, words_per_shingle, percent)).withColumnRenamed("node", "set_id")
    linked = (classes.select("set_id", "first_id").join(linked, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    groups = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(groups, "component").select("set_id", "component_id")
    return (rows.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))
