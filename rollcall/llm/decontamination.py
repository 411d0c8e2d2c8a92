"""Removing benchmark passages with a generalised suffix automaton.

The automaton holds every run of words that occurs in any test item. Training
text streams through it word by word while it tracks the longest run, ending at
the current word, that some item contains. Where that run holds a window (ten
words of an item, or a whole shorter item), the window's words are hit.

An automaton is built from the words of one block of items, so its size is
bounded whatever the number of items. Where there are several blocks, a filter of
fixed size first tells which texts may hold a window of any item. Only those, a
small part of a corpus, pass one automaton after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rollcall.llm.minhash import shingles
from rollcall.sources.staging import stored

#: Words of test items in one automaton at most (a single longer item still has one).
#: It takes about 100 MB in a Python worker.
BLOCK_WORDS = 200_000

#: Positions of the filter, a bit each (128 MB), and the positions that a window takes.
#: 20 million windows, about 100 MB of items, let one in 30,000 others pass.
FILTER_BITS, MARKS = 30, 4

#: Bytes of a text to bytes that words are made of: A-Z to lower case, other ASCII
#: characters than letters and digits to spaces.
FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


class ItemAutomaton:
    """Finds windows of test items in lists of words.

    States are numbered; state 0 is the empty run. ``length[s]`` is the longest run
    of state ``s``, ``link[s]`` the state of its longest suffix that occurs in more
    places, ``next[s]`` the state after each possible word.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        paths = []
        for _, words in items:
            state, path = 0, []
            for word in words:
                state = self._extend(state, word)
                path.append(state)
            paths.append(path)
        # Cloning leaves states of earlier items in place, but their suffix links change,
        # so what a state stands for is settled only now.
        self.within: dict[int, set] = {}  # items that contain the runs of a state of `window` words or more
        self.whole: dict[int, list[tuple[int, str | None]]] = {}  # short items that end in a state
        for (item, words), path in zip(items, paths):
            if 0 < len(words) < window:
                self.whole.setdefault(path[-1], []).append((len(words), item))
            for state in path if len(words) >= window else ():
                while self.length[state] >= window and item not in self.within.setdefault(state, set()):
                    self.within[state].add(item)
                    state = self.link[state]
        never = 1 << 60
        self.least = [never] * len(self.next)  # words of a run in a state before it holds a window
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = min((n for n, _ in self.whole.get(state, ())), default=never)
            self.least[state] = min(own, self.least[self.link[state]], window if state in self.within else never)

    def _new(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is one longer than that of ``state``."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        split = self._new(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = split
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._target(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._target(last, word)
        return new

    def _windows(self, state: int, run: int) -> Iterator[tuple[int, str | None]]:
        """Length and item of each window that ends the current run."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        if run >= self.window:
            yield from ((self.window, item) for item in self.within.get(state, ()))
        while state > 0:
            yield from ((n, item) for n, item in self.whole.get(state, ()) if n <= run)
            state = self.link[state]

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Hit stretches of ``words`` as (first, end), apart and in order, and the items they come from."""
        following, link, length, least = self.next, self.link, self.length, self.least
        state = run = 0
        hits: list[tuple[int, int]] = []
        items: set = set()
        for end, word in enumerate(words, 1):
            after = following[state].get(word)
            while after is None and state:
                state = link[state]
                run = length[state]
                after = following[state].get(word)
            if after is None:
                continue
            state, run = after, run + 1
            if run >= least[state]:
                found = set(self._windows(state, run))
                first = end - max(n for n, _ in found)
                while hits and hits[-1][1] >= first:
                    first = min(first, hits.pop()[0])
                hits.append((first, end))
                items.update(item for _, item in found)
        return hits, items


#: The automaton that this Python worker built last, by its block's name.
_built: dict[str, ItemAutomaton] = {}


def _merged(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(hits):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


def _matcher(block, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the hits of one block of items to the last three columns: n_words, spans, item_ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block.value[0] not in _built:
            _built.clear()
            _built[block.value[0]] = ItemAutomaton([(i, words_of(t)) for i, t in block.value[1]], window)
        automaton = _built[block.value[0]]
        for batch in batches:
            *kept, _, spans, items = batch.columns
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            rows = []
            for text, old_hits, old_items in zip(texts, spans.to_pylist(), items.to_pylist()):
                words = words_of(text)
                hits, found = automaton.match(words)
                if old_hits:
                    hits = _merged(hits + [(x["first"], x["end"]) for x in old_hits])
                rows.append((len(words), [{"first": a, "end": b} for a, b in hits],
                             sorted({*old_items, *(found - {None})})))
            added = zip(*rows) if rows else [()] * 3
            arrays = [pa.array(c, t) for c, t in zip(added, (pa.int64(), SPANS, pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([*kept, *arrays], batch.schema.names)
    return run


def _places(windows: np.ndarray) -> np.ndarray:
    """The filter positions of each window's hash, one row for each of ``MARKS``."""
    factors = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F], "u8")[:MARKS, None]
    return windows * factors >> np.uint64(64 - FILTER_BITS)


def _filter_of(items: DataFrame, window: int) -> tuple[np.ndarray, list[int]]:
    """The filter that lets every window pass, and the lengths that windows have."""
    bits, lengths = np.zeros(1 << FILTER_BITS - 3, np.uint8), set()
    for row in items.select("text").toLocalIterator():
        words = words_of((row.text or "").encode())
        if words:
            lengths.add(min(len(words), window))
            at = _places(shingles(b" ".join(words), window)).ravel()
            np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    return bits, sorted(lengths)


def _suspects(known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sets ``leak_words``, four columns from the end, and in the last whether a window may occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, lengths = known.value
        for batch in batches:
            counts, found = [], []
            for text in batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist():
                words = words_of(text)
                joined, suspect = b" ".join(words), False
                for n in lengths if words else ():
                    at = _places(shingles(joined, n))
                    suspect |= bool((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(0).any())
                counts.append(len(words))
                found.append(suspect)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], pa.array(counts, pa.int64()), *batch.columns[-3:-1],
                                              pa.array(found, pa.bool_())], batch.schema.names)
    return run


def _found(docs: DataFrame, items: DataFrame, window: int, then: Callable = lambda batches: batches) -> DataFrame:
    """What ``find_leaks`` returns; ``then`` goes over the rows that may have hits, in the worker that finds the last ones."""
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // (4 * BLOCK_WORDS) + 1  # four characters or more to a word and its space, in the mean
    none = F.array().cast("array<struct<first:int,end:int>>")
    docs = docs.drop("leak_words", "leak_spans", "leak_items").select(
        "*", F.lit(0).cast("long").alias("leak_words"), none.alias("leak_spans"),
        F.array().cast("array<string>").alias("leak_items"))
    clean = None
    if blocks > 1:
        mark = max([*docs.columns, "leak_"], key=len) + "_"  # a name that no column has
        judged = docs.withColumn(mark, F.lit(False))
        judged = judged.mapInArrow(_suspects(spark.sparkContext.broadcast(_filter_of(items, window))), judged.schema)
        clean = judged.filter(~F.col(mark)).drop(mark)
        docs = stored(judged.filter(mark).drop(mark), "leaks")
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = spark.sparkContext.broadcast((uuid4().hex, [(r[0], (r[1] or "").encode()) for r in rows]))
        match = _matcher(block, window)
        if k + 1 < blocks:
            docs = stored(docs.mapInArrow(match, docs.schema), "leaks")
        else:
            docs = docs.mapInArrow(lambda batches, match=match: then(match(batches)), docs.schema)
    return docs if clean is None else clean.unionByName(docs)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``leak_words``, ``leak_spans`` and ``leak_items`` added to every row.

    They hold the number of words in the text, the stretches of hit words (first
    word from 0, end excluded; apart and in order) and the ``item_id``s, as sorted
    distinct strings, of which a window occurs. A null text has no words, an item
    without words no window, repeated items count once, and an item without
    ``item_id`` hits words but isn't listed. Columns of ``docs`` with these three
    names are replaced.
    """
    return _found(docs, items, window)


def hit_words(spans: str = "leak_spans"):
    """How many words the stretches in a column of ``find_leaks`` cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])


def _cut(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts hit stretches of at least ``shortest`` words out of the texts; all other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(batch.column(batch.num_columns - 2).to_pylist()):
                spans = [x for x in spans if x["end"] - x["first"] >= shortest]
                if spans:
                    raw = texts[row].encode()
                    letter = np.frombuffer(raw.translate(FOLD), np.uint8) != 0x20
                    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False)).reshape(-1, 2)
                    pieces, done = [], 0
                    for span in spans:
                        pieces.append(raw[done:edges[span["first"], 0]])
                        done = edges[span["end"] - 1, 1]
                    texts[row] = b"".join([*pieces, raw[done:]]).decode()
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
    return run


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, shortest: int = 1,
                 most_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages they share with test items.

    Stretches of at least ``shortest`` hit words are cut out of the text; a document
    of which hit words make up more than ``most_coverage`` goes as a whole. All other
    rows and columns stay as they are.
    """
    own = docs.withColumnsRenamed({c: f"_own_{c}" for c in ("leak_words", "leak_spans", "leak_items")})
    # One pass finds and cuts, so a task needs one Python worker, not two.
    found = _found(own, items, window, _cut(shortest))
    return found.filter(hit_words() <= F.col("leak_words") * most_coverage).select(*own.columns).toDF(*docs.columns)
