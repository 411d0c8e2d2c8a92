"""Collocations: phrases whose words occur together far more often than apart.

Counts of word sequences are held in weighted acyclic automata. A path of an automaton
spells a sequence and ends in its count; equal endings are stored once. Every task turns
the sorted sequences of some million words into one automaton, cuts it into ranges of
prefixes and sends each range to the task that unites that range, adding up counts.

A sequence can only be frequent if the two one word shorter in it are. Sequences are
therefore counted by length, and those of each length only where a filter of fixed size
lets both shorter ones pass. It may let rare ones pass too, but never stops a frequent
one, so counts of frequent sequences are exact.

To score a phrase, the counts of its parts are needed, which lie in other ranges. Each
range sends the distinct parts of its phrases there, where they are followed through the
automaton, all at once, and their counts sent back. So even the most common word is asked
for once by a range, not once by a phrase.

Words stand for 64-bit hashes of language and word, which are taken as unique.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from rollcall.sources.staging import stored

#: Characters that end a piece, across which no phrase reaches.
CUTS = b".,;:!?\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D.,;:!?]+"

#: Words that a task counts at once, and words of the corpus for each range.
SHARD_WORDS = 4_000_000
RANGE_WORDS = 4_000_000

#: Positions of the filter, a bit each: 16 MB at any size of the corpus.
FILTER_BITS = 27

#: Parts in which a language's phrases are ranked before the last ranking.
RANKED_PARTS = 64

#: Layers of an automaton from the first word to the last. A layer has the number of arcs of
#: each state, and of each arc the word and the state, or count, that it leads to.
Layers = list[tuple[np.ndarray, np.ndarray, np.ndarray]]

_TO_LINES = bytes.maketrans(CUTS, b"\n" * len(CUTS))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence, given its words column by column."""
    found = np.zeros(len(columns[0]), "u8")
    for column in columns:
        found = _mixed(found * np.uint64(0xD6E8FEB86659FD93) + column)
    return found


def _arcs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Numbers ``start`` to ``start + size - 1`` of each pair, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def automaton(sequences: np.ndarray, counts: np.ndarray) -> Layers:
    """The automaton of sorted distinct sequences, one in a row, built from their ends.

    A state is complete where the sorted sequences move on to another prefix; complete
    states with the same arcs become one.
    """
    layers, leads_to = [], counts.astype("u8")
    for depth in reversed(range(sequences.shape[1])):
        new = np.zeros(len(sequences), bool)
        new[:1] = True
        for k in range(depth):
            new[1:] |= sequences[1:, k] != sequences[:-1, k]
        starts, words = np.flatnonzero(new), sequences[:, depth]
        sizes = np.diff(starts, append=len(sequences))
        marks = np.add.reduceat(_keys([words, leads_to]), starts) if len(starts) else np.zeros(0, "u8")
        _, first, state = np.unique(_keys([marks, sizes.astype("u8")]), return_index=True, return_inverse=True)
        arcs = _arcs(starts[first], sizes[first])
        layers.append((sizes[first], words[arcs], leads_to[arcs]))
        sequences, leads_to = sequences[starts], state.astype("u8")
    return layers[::-1]


def unfolded(layers: Layers) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of an automaton, sorted, and their counts."""
    columns, state = [], np.zeros(min(1, len(layers[0][0])), "i8")
    for sizes, words, leads_to in layers:
        of, starts = sizes[state], (np.cumsum(sizes) - sizes)[state]
        arcs = _arcs(starts, of)
        columns = [np.repeat(c, of) for c in columns] + [words[arcs]]
        state = leads_to[arcs].astype("i8")
    return np.stack(columns, 1), state


def counts_of(layers: Layers, sequences: np.ndarray) -> np.ndarray:
    """The count of each sequence, 0 where the automaton lacks it; all are followed word by word together."""
    state, known = np.zeros(len(sequences), "i8"), np.full(len(sequences), len(layers[0][0]) > 0)
    for (sizes, words, leads_to), word in zip(layers, sequences.T):
        names, rank = np.unique(words, return_inverse=True)
        if not len(names):
            return np.zeros(len(sequences), "i8")
        arcs = np.repeat(np.arange(len(sizes)), sizes) * len(names) + rank
        asked = np.minimum(np.searchsorted(names, word), len(names) - 1)
        at = np.minimum(np.searchsorted(arcs, state * len(names) + asked), len(arcs) - 1)
        known &= (names[asked] == word) & (arcs[at] == state * len(names) + asked)
        state = np.where(known, leads_to[at].astype("i8"), 0)
    return state * known


def summed(sequences: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct sequences with their total counts."""
    if not len(sequences):
        return sequences, counts
    order = np.lexsort(sequences.T[::-1])
    sequences, counts = sequences[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], (sequences[1:] != sequences[:-1]).any(1)]))
    return sequences[starts], np.add.reduceat(counts, starts)


def _ranges(sequences: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each sequence. Those with a common first word spread over an eighth of all ranges."""
    place = sequences[:, 0] + (sequences[:, 1] >> np.uint64(3) if sequences.shape[1] > 1 else np.uint64(0))
    return ((place >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype("i4")


def _by_range(sequences: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each range with the row numbers of its sequences, in their order."""
    of = _ranges(sequences, ranges)
    order = np.argsort(of, kind="stable")
    cuts = np.flatnonzero(np.diff(of[order], prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(order)]):
        yield int(of[order[start]]), order[start:end]


def _small(layers: Layers) -> bytes:
    least = lambda x: x.astype(np.min_scalar_type(int(x.max()) if len(x) else 0))
    return pickle.dumps([(least(sizes), words, least(leads_to)) for sizes, words, leads_to in layers], 5)


def _large(data: bytes) -> Layers:
    return [(sizes.astype("i8"), words, leads_to) for sizes, words, leads_to in pickle.loads(data)]


class _Words(dict):
    """Hashes of one language's words."""

    def __init__(self, lang: str):
        self.lang = xxhash.xxh3_64_intdigest(lang.encode())

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word, self.lang)
        return found


class _Shard:
    """The words of some documents, and in which piece each is."""

    def __init__(self):
        self.langs: dict[str, _Words] = {}
        self.clear()

    def clear(self) -> None:
        self.words, self.sizes, self.length = [], [], 0
        self.langs.clear()

    def add(self, lang: str, text: bytes) -> None:
        known = self.langs.get(lang)
        if known is None:
            known = self.langs[lang] = _Words(lang)
        words = []
        for piece in text.lower().translate(_TO_LINES).split(b"\n"):
            found = piece.split()
            if found:
                words += found
                self.sizes.append(len(found))
        self.words.append(np.fromiter(map(known.__getitem__, words), "u8", len(words)))
        self.length += len(words)

    def sequences(self, n: int, frequent: np.ndarray | None) -> np.ndarray:
        """All sequences of ``n`` words within pieces whose two shorter ones may be frequent."""
        words, piece = np.concatenate([np.zeros(0, "u8"), *self.words]), np.repeat(np.arange(len(self.sizes)), self.sizes)
        m = max(len(words) - n + 1, 0)
        good = piece[:m] == piece[n - 1:]
        if frequent is not None and m:
            at = _keys([words[k:k + m + 1] for k in range(n - 1)]) >> np.uint64(64 - FILTER_BITS)
            passed = (frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("u1") & 1).astype(bool)
            good &= passed[:-1] & passed[1:]
        at = np.flatnonzero(good)
        return np.stack([words[at + k] for k in range(n)], 1)

    def names(self, words: np.ndarray) -> list[tuple[str, bytes]]:
        """Language and spelling of each hash of ``words``."""
        spelt = {number: (lang, word) for lang, known in self.langs.items() for word, number in known.items()}
        return [spelt[x] for x in words.tolist()]


MESSAGE = pa.schema([("length", pa.int32()), ("range", pa.int32()), ("kind", pa.int32()), ("data", pa.binary())])
MESSAGE_COLUMNS = "length int, range int, kind int, data binary"


def _message(*row: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, MESSAGE.types)], schema=MESSAGE)


def _count(n: int, ranges: int, frequent: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Automata of the sequences of ``n`` words in the given texts, one for each shard and range."""
    def pieces(shard: _Shard) -> Iterator[pa.RecordBatch]:
        found = shard.sequences(n, frequent)
        found, counts = summed(found, np.ones(len(found), "i8"))
        names = shard.names(found[:, 0]) if n == 1 else None
        for part, rows in _by_range(found, ranges):
            spelt = [names[i] for i in rows] if names else None
            yield _message(n, part, 0, pickle.dumps((_small(automaton(found[rows], counts[rows])), spelt), 5))
        shard.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                if text.is_valid:
                    shard.add(lang.as_py(), text.as_py())
                if shard.length >= SHARD_WORDS:
                    yield from pieces(shard)
        yield from pieces(shard)
    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, Iterator[tuple[int, bytes]]]]:
    """Messages of each length and range, which come sorted, as kind and data."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (length, part), group in groupby(rows, key=lambda row: row[:2]):
        yield length, part, ((row[2], row[3]) for row in group)


def _unite(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One automaton for each range, with the counts of all shards added up, without those below ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, part, group in _groups(batches):
            total, waiting, size, names = (np.zeros((0, n), "u8"), np.zeros(0, "i8")), [], 0, {}

            def added() -> tuple[np.ndarray, np.ndarray]:
                return summed(*(np.concatenate(x) for x in zip(total, *waiting)))

            for _, data in group:
                layers, spelt = pickle.loads(data)
                waiting.append(unfolded(_large(layers)))
                names.update(zip(waiting[-1][0][:, 0].tolist(), spelt or ()))
                size += len(waiting[-1][0])
                if size > max(SHARD_WORDS, len(total[0])):
                    total, waiting, size = added(), [], 0
            sequences, counts = added()
            often = counts >= least
            sequences, counts = sequences[often], counts[often]
            spelt = [names[x] for x in sequences[:, 0].tolist()] if n == 1 else None
            if len(sequences):
                yield _message(n, part, 0, pickle.dumps((_small(automaton(sequences, counts)), spelt), 5))
    return run


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter positions of all sequences."""
    for _, _, group in _groups(batches):
        for _, data in group:
            sequences, _ = unfolded(_large(pickle.loads(data)[0]))
            at = np.unique(_keys(list(sequences.T)) >> np.uint64(64 - FILTER_BITS)).astype("i8")
            yield pa.RecordBatch.from_arrays([pa.array(at)], ["at"])


def _filter(counts: DataFrame) -> np.ndarray:
    """The filter that lets all sequences of ``counts`` pass; its blocks of 4 KB are put together from at most 16 MB."""
    blocks = (counts.mapInArrow(_marks, "at long").select((F.col("at") + 1).alias("at"))
              .groupBy(F.bitmap_bucket_number("at").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    found = np.zeros(1 << FILTER_BITS - 3, "u1")
    for row in blocks.toLocalIterator():
        found[(row.block - 1) * 4096:row.block * 4096] = np.frombuffer(bytes(row.bits), "u1")
    return found


def _parts(n: int) -> list[tuple[int, int]]:
    """Start and end of the parts whose counts or names a phrase of ``n`` words needs."""
    return sorted({(k, k + 1) for k in range(n)} | {(0, k) for k in range(1, n)} | {(k, n) for k in range(1, n)})


def _ask(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each automaton of phrases, their distinct parts to the parts' ranges, with the phrases' highest count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, part, group in _groups(batches):
            for _, data in group:
                phrases, counts = unfolded(_large(pickle.loads(data)[0]))
                for length in range(1, n):
                    of = [(a, b) for a, b in _parts(n) if b - a == length]
                    asked = np.concatenate([phrases[:, a:b] for a, b in of])
                    highest = np.tile(counts, len(of))
                    order = np.lexsort((-highest, *asked.T[::-1]))
                    asked, highest = asked[order], highest[order]
                    new = np.concatenate([[True], (asked[1:] != asked[:-1]).any(1)])
                    asked, highest = asked[new], highest[new]
                    for to, rows in _by_range(asked, ranges):
                        yield _message(length, to, 1, pickle.dumps((n, part, asked[rows], highest[rows]), 5))
    return run


def _answer(covering: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts and names of the parts asked for, and to each range those of its own that a longer phrase covers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, part, group in _groups(batches):
            _, data = next(group)  # the automaton comes first
            layers, spelt = pickle.loads(data)
            layers = _large(layers)
            words = unfolded(layers)[0][:, 0] if spelt else None
            for _, data in group:
                n, to, asked, highest = pickle.loads(data)
                counts = counts_of(layers, asked)
                names = [spelt[i] for i in np.searchsorted(words, asked[:, 0])] if spelt else None
                yield _message(n, to, 1, pickle.dumps((asked, counts, names), 5))
                if length > 1:
                    yield _message(length, part, 2, pickle.dumps(asked[100 * highest >= covering * counts], 5))
    return run


FOUND = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64()), ("l", pa.int64()),
                   ("r", pa.int64()), ("score", pa.int64())])


def _lowest_cut(a: int, parts: list[tuple[int, int]]) -> tuple[int, int, int, int]:
    """``a``, both parts' counts and the score of the cut that scores lowest, in exact whole numbers."""
    score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(parts))
    return a, *parts[k], score


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of each range that no longer one covers, scored."""
    for n, _, group in _groups(batches):
        known, names, covered = {k: [] for k in range(1, n)}, {}, []
        _, data = next(group)
        phrases, counts = unfolded(_large(pickle.loads(data)[0]))
        for kind, data in group:
            if kind == 2:
                covered.append(pickle.loads(data))
            else:
                asked, found, spelt = pickle.loads(data)
                known[asked.shape[1]].append((asked, found))
                names.update(zip(asked[:, 0].tolist(), spelt or ()))
        if covered:
            gone = counts_of(automaton(*summed(x := np.concatenate(covered), np.ones(len(x), "i8"))), phrases) > 0
            phrases, counts = phrases[~gone], counts[~gone]
        answers = {k: automaton(*(summed(*map(np.concatenate, zip(*x))))) for k, x in known.items()}
        sides = [[counts_of(answers[b - a], phrases[:, a:b]).tolist() for a, b in ((0, k), (k, n))] for k in range(1, n)]
        scored = [_lowest_cut(a, cuts) for a, cuts in zip(counts.tolist(), zip(*(zip(*side) for side in sides)))]
        spelt = [[names[x] for x in phrase] for phrase in phrases.tolist()]
        columns = [[x[0][0] for x in spelt], [b" ".join(word for _, word in x).decode() for x in spelt],
                   *(zip(*scored) if scored else [()] * 4)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, FOUND.types)], schema=FOUND)


def _dealt(messages: DataFrame) -> DataFrame:
    """Messages of each length and range in one task, the automaton first."""
    return messages.repartition("length", "range").sortWithinPartitions("length", "range", "kind")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, covering: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often their words occur together than apart.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of its two parts), ``n`` (words of the language) and ``score``, a million times
    a * a / (l * r) rounded down. A phrase has 2 to ``most_words`` words and occurs
    ``least`` times or more. It is cut in two where that scores lowest, and left out if a
    phrase one word longer holds it and occurs at least ``covering`` percent as often.
    Order is by score, then ``a``, both falling, then the phrase's bytes.

    Letters A-Z count as lower case. Phrases don't reach across punctuation or line ends.
    A null text has no words, rows without ``lang`` count as ``und``, and repeated rows
    count each time. Only ``lang`` and ``text`` are read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    totals = stored(docs.groupBy("lang").agg(F.coalesce(F.sum(F.regexp_count("text", F.lit(WORD))), F.lit(0)).cast("long").alias("n")),
                    "phrase-totals")
    ranges = int(totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // RANGE_WORDS + 8
    counts, frequent = [], None
    for n in range(1, most_words + 1):
        shards = docs.mapInArrow(_count(n, ranges, frequent), MESSAGE_COLUMNS)
        counts.append(stored(_dealt(shards).mapInArrow(_unite(least), MESSAGE_COLUMNS), f"phrase-counts-{n}"))
        frequent = _filter(counts[-1]) if n < most_words else None
    every, phrases = counts[0], counts[1]
    for more in counts[2:]:
        phrases = phrases.unionByName(more)
    every = every.unionByName(phrases)
    asked = phrases.mapInArrow(_ask(ranges), MESSAGE_COLUMNS)
    answers = _dealt(every.unionByName(asked)).mapInArrow(_answer(covering), MESSAGE_COLUMNS)
    found = stored(_dealt(phrases.unionByName(answers)).mapInArrow(
        _score, "lang string, phrase string, a long, l long, r long, score long"), "phrases")

    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = (found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
             .filter(F.col("rank") <= top))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
