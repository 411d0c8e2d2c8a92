"""Periodic runs: stretches of a text that repeat one passage several times over.

A run is a stretch of words with a smallest period q (words q apart are identical)
that holds three periods at least and that no neighbouring word extends. Such runs
come from stuck generators, padded pages and copied lists.

Comparing words at every distance would take time with the square of a text's
length. Instead, string synchronising sets pick few positions to compare. For a
scale t, a power of two, a position is in the set if, of the hashes of the t-word
blocks that start up to t words after it, the first or the last is the lowest. That
depends on the 2t words from the position on alone, so equal contexts are picked
alike, and a run of period 3t to 6t has two picked positions with equal contexts
exactly one period apart. All such pairs propose their distance, which is then
checked word by word.

Blocks that repeat within a third of their length would be picked everywhere or
nowhere. They lie in runs found at smaller scales and are left out of the lowest.
Periods below the smallest scale's are looked for at each distance directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

#: Fewest words of a run that is reported, and fewest periods in any run.
LEAST_WORDS = 24
LEAST_PERIODS = 3

#: Words in a block of the smallest scale; periods below three blocks are sought directly.
SMALLEST_BLOCK = 8

#: Documents handled at a time.
ROWS = 256

NEVER = np.uint64(2**64 - 1)

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))
ARROW_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned numbers as well-spread ones."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def _stretches(equal: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of each unbroken stretch of true values of ``least`` at least."""
    edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return zip(starts[long].tolist(), ends[long].tolist())


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two sequences share from their start, compared in blocks of growing size."""
    at, size, end = 0, 64, min(len(left), len(right))
    while at < end:
        differ = left[at:min(at + size, end)] != right[at:min(at + size, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 2
    return end


def _synchronising(blocks: np.ndarray, size: int) -> np.ndarray:
    """Positions whose first or last of ``size + 1`` consecutive block hashes is the lowest."""
    low, width = blocks, 1
    while width < size:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[:-1], low[1:])
    return np.flatnonzero((low != NEVER) & ((low == blocks[:len(low)]) | (low == blocks[size:])))


def _proposals(at: np.ndarray, contexts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and distance of all pairs with equal contexts, ``shortest`` to twice as many words apart.

    Contexts don't repeat within a sixth of their length, so a position has fewer than 20 partners.
    """
    order = np.argsort(contexts, kind="stable")
    at, contexts = at[order], contexts[order]
    found, step = [], 1
    while step < len(at):
        distance = at[step:] - at[:-step]
        near = (contexts[step:] == contexts[:-step]) & (distance < 2 * shortest)
        if not near.any():
            break
        near &= distance >= shortest
        found.append((at[:-step][near], distance[near]))
        step += 1
    if not found:
        return at[:0], at[:0]
    return tuple(np.concatenate(x) for x in zip(*found))


def runs_of(words: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start, then period."""
    n, found = len(words), {}
    if n < least_words:
        return []
    # A multiple of a run's period gives the same stretch; the smallest comes first and stays.
    for period in range(1, min(3 * SMALLEST_BLOCK, n // LEAST_PERIODS + 1)):
        for start, end in _stretches(words[period:] == words[:-period], (LEAST_PERIODS - 1) * period):
            found.setdefault((start, end + period - start), period)

    hashes, width, size = _mixed(words.astype("u8") + np.uint64(1)), 1, SMALLEST_BLOCK
    while LEAST_PERIODS * 3 * size <= n:
        while width < 2 * size:
            if width == size:
                blocks = hashes
            hashes, width = _mixed(hashes[:-width] * np.uint64(0xD6E8FEB86659FD93) + hashes[width:]), width * 2
        chosen = blocks.copy()
        for (start, length), period in found.items():
            if 3 * period <= size <= length:
                chosen[start:start + length - size + 1] = NEVER
        at = _synchronising(chosen, size)
        at, distance = _proposals(at, hashes[at], 3 * size)
        # In a run, a whole period after the position or one before it repeats too. Its last or first
        # block tells at once.
        after, before = at + distance - size, at - distance
        fits = np.zeros(len(at), bool)
        inside = after + distance < len(blocks)
        fits[inside] = blocks[after[inside]] == blocks[after[inside] + distance[inside]]
        inside = before >= 0
        fits[inside] |= blocks[before[inside]] == blocks[at[inside]]
        at, distance = at[fits], distance[fits]
        order, last, end = np.lexsort((at, distance)), 0, 0
        for position, period in zip(at[order].tolist(), distance[order].tolist()):
            if period == last and position < end:
                continue
            start = position - _agreeing(words[:position][::-1], words[period:position + period][::-1])
            last, end = period, position + _agreeing(words[position:], words[position + period:])
            if end - start >= (LEAST_PERIODS - 1) * period:
                found.setdefault((start, end + period - start), period)
        size *= 2
    return sorted((start, length, period) for (start, length), period in found.items() if length >= least_words)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with the first period of each run left, joined by single spaces."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


def _find(text: bytes | None, least_words: int) -> tuple[list[tuple[int, int, int]], bytes]:
    words = text.split() if text else []
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    runs = runs_of(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), least_words)
    return runs, collapsed(words, runs)


def _added(least_words: int, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            found = [_find(text, least_words) for text in texts]
            runs = pa.array([[dict(zip(("start", "length", "period"), x)) for x in r] for r, _ in found], ARROW_RUNS)
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, runs, pa.array([x for _, x in found], pa.binary()).cast(pa.string())],
                [*columns, "runs", "collapsed"])
    return run


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the periodic runs of each text, and the text without their repeats.

    Adds ``runs``, an array of ``start`` (word number from 0), ``length`` and
    ``period`` in words, ordered by start, then period, and ``collapsed``, the words
    outside of repeats joined by single spaces. Words are split at white space and
    compared as they are. A null or empty text has no runs and an empty ``collapsed``.
    Every row is handled on its own, so repeated rows stay; own columns named like
    the added ones are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("runs", "collapsed")]
    schema = T.StructType([*kept, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(
        _added(least_words, [f.name for f in kept]), schema)
