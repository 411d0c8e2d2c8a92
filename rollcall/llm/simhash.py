"""SimHash near-duplicates, found through Golay-code keys.

Two fingerprints of 64 bits are linked if they differ in at most two. Comparing
all of them is out of the question, so linked fingerprints must share a key. A
fingerprint is cut into segments of 23, 23 and 18 bits. Two errors leave at least
one of the three segments untouched; that segment's value is one half of a key.
The other half comes from the next segment, where up to two errors may lie: the
numbers of all code words of the binary Golay code within four bits of it. The
code is perfect with radius three, so a segment has one or six such code words,
and two segments up to two bits apart always share one: that of the point midway.

Fingerprints that share a key are joined and their distance is verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from rollcall.llm.components import components
from rollcall.sources.staging import stored

MOST_BITS = 2
SEED = 42

#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101

#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))

#: Fingerprints of a key that are compared pair by pair at most; larger groups are
#: linked through shared neighbours, which takes 65 rows for each fingerprint.
PAIRED = 64

#: Shingles hashed at once, so that a long text needs no more memory than a short one.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The SimHash of a text as an unsigned number; 0 if it has no words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    n, total, ones = min(words_per_shingle, len(words)), 0, np.zeros(64, np.int64)
    for at in range(0, len(words) - n + 1, BLOCK):
        part = words[at:at + BLOCK + n - 1]
        hashes = np.fromiter(
            [xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in zip(*(part[k:] for k in range(n)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(words_per_shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x, words_per_shingle) for x in batch.column(1).cast(pa.binary()).to_pylist()]
            prints = pa.array(np.array(found, "u8").view("i8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "print"])
    return run


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: 0 for code words, equal for equal errors."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << bit - 11, 0)
    return rest


@cache
def _errors() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits, padded by repeating the first."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    by_syndrome: list[list[int]] = [[] for _ in range(1 << 11)]
    for syndrome, pattern in zip(_syndromes(patterns), patterns):
        by_syndrome[syndrome].append(int(pattern))
    return np.array([x + x[:1] * (6 - len(x)) for x in by_syndrome])


def keys(prints: np.ndarray) -> np.ndarray:
    """Keys of unsigned fingerprints, 18 columns with repeats; see the module's text."""
    parts = [(prints >> np.uint64(at)).astype(np.int64) & (1 << width) - 1 for at, width in SEGMENTS]
    found = []
    for k, exact in enumerate(parts):
        near = parts[(k + 1) % 3]
        code_words = near[:, None] ^ _errors()[_syndromes(near)]
        found.append(k << 35 | exact[:, None] << 12 | code_words >> 11)
    return np.hstack(found)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        found = np.sort(keys(prints.view("u8")), axis=1)
        new = np.hstack([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[new]), pa.array(np.repeat(prints, new.sum(1)))], ["key", "print"])


def links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``print`` up to ``MOST_BITS`` apart.

    Groups of up to ``PAIRED`` fingerprints with a common key give each linked pair.
    In larger ones every fingerprint names itself and the 64 that differ in one bit;
    two are linked exactly if they name a common one, and hang on the smallest that
    does. All linked fingerprints are then connected without comparing all pairs.
    """
    keyed = prints.mapInArrow(_key_rows, "key long, print long")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(keyed.join(sizes, "key"), "simhash-keys")
    few = shared.filter(F.col("n") <= PAIRED)
    pairs = (few.select("key", F.col("print").alias("a")).join(few.select("key", F.col("print").alias("b")), "key")
             .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)))
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -1 << 63) for b in range(64)))
    named = (shared.filter(F.col("n") > PAIRED).select("print").distinct()
             .select("print", F.explode(flips).alias("flip"))
             .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("named")))
    lowest = named.groupBy("named").agg(F.min("print").alias("b"), F.count("*").alias("n")).filter("n > 1")
    stars = named.join(lowest, "named").select(F.col("print").alias("a"), "b").filter("a <> b")
    return pairs.select("a", "b").unionByName(stars)


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among all documents reachable over
    links. Letters A-Z count as lower case, words are split at white space, a text
    of fewer words is one shingle. Texts that are null, empty or blank have
    fingerprint zero, which links like any other. Repeated rows are copies of each
    other, and rows without ``doc_id`` belong to groups but never name them, unless
    no other row is in the group. Only ``doc_id`` and ``text`` are read.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long"
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints(words_per_shingle), schema), "simhash")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    linked = components(links(classes.select("print"))).withColumnRenamed("node", "print")
    linked = classes.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    groups = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(groups, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with the document of the smallest ``doc_id`` left of each group.

    Of rows that repeat a ``doc_id`` and its text one stays. Rows without
    ``doc_id`` can't be told apart by id; of those, each different text stays.
    """
    extra = (near_duplicates(docs, words_per_shingle).filter("doc_id <> component_id")
             .select(F.col("doc_id").alias("_extra_id")).distinct())
    return docs.join(extra, docs["doc_id"] == F.col("_extra_id"), "left_anti").dropDuplicates(["doc_id", "text"])
