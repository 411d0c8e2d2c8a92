"""Periodic runs, shingle near-duplicates and collocations against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import minhash, periodic_runs, phrases, queries


def all_runs(words, least):
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j - i >= 2 * period:
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items() if length >= least)


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def with_repeats(rng):
    words = [rng.randrange(rng.choice([2, 3, 50, 1000])) for _ in range(rng.randint(0, 600))]
    for _ in range(rng.randint(0, 3) if len(words) > 30 else 0):
        at = rng.randrange(len(words) - 9)
        period = rng.randint(1, max(1, (len(words) - at) // 3))
        inner = rng.randint(1, max(1, period // 4))  # a passage that partly repeats itself
        for i in range(at + inner, at + int(period * rng.random())):
            words[i] = words[i - inner]
        for i in range(at + period, min(len(words), at + int(period * rng.uniform(2, 6)))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("words", [[], [1], [7] * 23, [7] * 24, [7] * 3000, fibonacci(2500), [*range(300)] * 3,
                                   [*([1] * 100 + [2]) * 3], [0, 1, 2] * 8 + [0, 1] * 12])
def test_runs_of_special_sequences(words):
    assert periodic_runs.runs_of(np.array(words, np.int64)) == all_runs(words, 24)


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(600):
        words = with_repeats(rng)
        assert periodic_runs.runs_of(np.array(words, np.int64)) == all_runs(words, 24)


def test_runs_of_documents(spark):
    rows = [(1, None), (2, ""), (3, "a b " * 20 + "end"), (3, "a b " * 20 + "end"), (None, "x\ty\n" * 12), (4, "plain text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("own")).withColumn("start", F.lit(5))
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert periodic_runs.find_runs(docs).count() == 6 and periodic_runs.find_runs(docs.limit(0)).count() == 0
    assert [tuple(x) for x in got[3].runs] == [(0, 40, 2)] and got[3].collapsed == "a b end" and got[3].start == 5
    assert got[None].collapsed == "x y" and got[4].collapsed == "plain text"
    assert got[1].runs == got[2].runs == [] and got[1].collapsed == got[2].collapsed == ""
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert digests[3][1:6] == (1, 0, 40, 2, 20000) and digests[1][1:6] == (0, None, None, None, None)


def shingle_set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def brute_groups(docs, percent):
    sets = {i: shingle_set(text) for i, text in docs}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " \n", "two words", "Two  WORDS", "one", "a b c d e", "a b c d e"]
    for size in (12, 40, 150, 400):
        for _ in range(12):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [edited(rng, base, rng.randrange(1 + size // 20)) for _ in range(rng.randint(1, 6))]
    crowd = [f"c{k}" for k in range(150)]  # many near copies, some just out of reach of most others
    texts += [edited(rng, crowd, rng.randrange(6)) for _ in range(160)]
    docs = list(enumerate(texts))
    monkeypatch.setattr(minhash, "PAIRED", 20)
    monkeypatch.setattr(minhash, "BLOCK", 30)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("found", F.lit(1)).withColumn("key", F.lit(1))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(df, percent=85).collect()}
    assert got == brute_groups(docs, 85)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(5, text), (5, text), (None, text), (7, text + " end"), (8, None), (None, "alone here")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicates(df).collect()), key=repr)
    assert got == sorted([(5, 46, 5), (5, 46, 5), (None, 46, 5), (7, 47, 5), (8, 0, 8), (None, 1, None)], key=repr)
    assert minhash.near_duplicates(df.limit(0)).count() == 0


def brute_phrases(docs, least, top):
    counts = {}
    for lang, text in docs:
        known = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            known.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    rows = []
    for lang, known in counts.items():
        total, found = sum(n for p, n in known.items() if len(p) == 1), []
        often = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        covered = {p[k:k + 2] for p, a in often.items() if len(p) == 3 for k in (0, 1) if 100 * a >= 50 * known[p[k:k + 2]]}
        for p, a in often.items():
            if p not in covered:
                score, k = min((10 ** 6 * a * a // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, left, right, total, -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard_words", [150, 4_000_000])
def test_collocations_equal_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    rng = random.Random(6)
    words = ["the", "The", "of", "new", "york", "city", "é", "ß", *(f"w{k}" for k in range(12))]
    text = lambda: "".join(rng.choice(["new york city", "new york", *words]) + rng.choice([" ", " ", "\t", "  ", ", ", ".\n"])
                           for _ in range(rng.randint(0, 90)))
    docs = [(rng.choice(["en", "de", None, "und"]), text()) for _ in range(120)] + [("en", None), ("xx", None), ("xx", "")]
    df = spark.createDataFrame(docs, "lang string, text string").withColumn("n", F.lit(1)).withColumn("rank", F.lit(1)).repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(df, least=5, top=40).collect())
    assert got == brute_phrases(docs, 5, 40) and len(got) > 60
    assert phrases.collocations(df.limit(0)).count() == 0


def test_automaton_returns_its_sequences():
    rng = np.random.default_rng(2)
    sequences, counts = phrases.summed(rng.integers(0, 9, (500, 3), "u8"), np.ones(500, "i8"))
    layers = phrases.automaton(sequences, counts)
    back, known = phrases.unfolded(layers)
    assert (back == sequences).all() and (known == counts).all()
    asked = rng.integers(0, 11, (300, 3), "u8")
    want = {tuple(s): c for s, c in zip(sequences.tolist(), counts.tolist())}
    assert phrases.counts_of(layers, asked).tolist() == [want.get(tuple(x), 0) for x in asked.tolist()]
