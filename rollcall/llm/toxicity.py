"""Toxicity scores from subword embeddings under a linear softmax.

A text is the bag of its words' character n-grams, word ends included. Each n-gram
has a small vector; their average goes through one linear layer and a softmax.
Vectors and layer are trained together in numpy on a bounded sample of labelled
documents. A misspelt or inflected insult still shares most n-grams with the forms
seen in training, so it scores like them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rollcall.llm.decontamination import words_of

#: Bytes of an n-gram, including the space that marks either end of a word.
GRAMS = (4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 4

#: Labelled documents to train on at most.
SAMPLE = 4000

#: Bytes of their texts at most, and of a single one.
SAMPLE_BYTES, LONGEST_SAMPLE = 64 << 20, 4 << 20
STEPS = 20
TOGETHER = 250

#: N-grams in fewer training texts than this have no vector: they can only be learnt by heart.
LEAST_TEXTS = 5

#: Standard deviations by which an n-gram must favour toxic texts to start with its log odds.
CLEAR = 3.0

THRESHOLD = 0.3

#: Bytes of joined words looked at together, so that long texts take no more memory.
BLOCK = 1 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on; null counts as the text ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def grams(text: bytes | None) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams within the words of ``text``, in parts."""
    line = b" " + b" ".join(words_of(text)) + b" "
    for at in range(0, len(line), BLOCK):
        part = np.frombuffer(line[at:at + BLOCK + max(GRAMS) - 1], np.uint8)
        letter = part != 0x20
        for n in GRAMS:
            starts = min(BLOCK, len(part) - n + 1)
            if starts <= 0:
                continue
            code, inside = np.full(starts, n, np.uint32), np.ones(starts, bool)
            for k in range(n):
                code = code * np.uint32(0x01000193) ^ part[k:k + starts]
                if 0 < k < n - 1:
                    inside &= letter[k:k + starts]
            code = code[inside]
            yield (code ^ code >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(32 - 18)


@dataclass
class Model:
    """``table`` holds each bucket's vector already passed through the layer, as log odds."""
    table: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        total, n = 0.0, 0
        for part in grams(text):
            total, n = total + float(self.table[part].sum()), n + len(part)
        return float(1 / (1 + np.exp(-(total / max(n, 1) + self.bias))))


class _Momentum:
    """Gradient steps whose length is set by the steepest recent slope of the whole array.

    A common length, unlike one per weight, leaves n-grams of few texts nearly where they were.
    """

    def __init__(self, rate: float):
        self.rate, self.steepest, self.speed, self.steps = rate, 0.0, 0.0, 0

    def __call__(self, slope: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.steepest = 0.9 * self.steepest + 0.1 * float((slope ** 2).max())
        scale = np.sqrt(self.steepest / (1 - 0.9 ** self.steps)) + 1e-12
        self.speed = 0.8 * self.speed + slope / scale
        return self.rate * self.speed


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, seed: int = 3) -> Model:
    """Train on bags of (distinct buckets, their shares of the text) and labels 0 or 1.

    Insults are a small part of a text, so the average hides them at first. The
    first dimension therefore starts with the log odds of n-grams that clearly
    favour toxic texts; all vectors and the layer are then trained together.
    """
    n1 = int(toxic.sum())
    n0 = len(toxic) - n1
    prior = float(np.log((n1 + 1) / (n0 + 1)))
    if not (n0 and n1):
        return Model(np.zeros(BUCKETS), prior)
    in_toxic, in_clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for (found, _), label in zip(bags, toxic):
        (in_toxic if label else in_clean)[found] += 1
    odds = np.log((in_toxic + 0.5) / (n1 + 1)) - np.log((in_clean + 0.5) / (n0 + 1))
    clear = odds > CLEAR * np.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5))

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = np.where(clear, odds, 0)
    common = in_toxic + in_clean >= LEAST_TEXTS
    vectors[~common] = 0
    parts = []  # a few texts at a time, so that a step's intermediate arrays stay small
    for at in range(0, len(bags), TOGETHER):
        some = [(b[common[b]], s[common[b]]) for b, s in bags[at:at + TOGETHER]]
        doc = np.repeat(np.arange(len(some)), [len(b) for b, _ in some])
        parts.append((*(np.concatenate(x) for x in zip(*some)), doc, np.eye(2)[toxic[at:at + TOGETHER]]))
    layer = random.normal(0, 0.1, (DIMENSIONS, 2))
    layer[0] = -10, 10
    bias = np.array([0, prior])
    move_vectors, move_layer = _Momentum(0.15), _Momentum(2.0)
    for _ in range(STEPS):
        slope, layer_slope, bias_slope = np.zeros((BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, 2)), np.zeros(2)
        for buckets, shares, doc, truth in parts:
            mean = np.stack([np.bincount(doc, shares * vectors[buckets, d], len(truth)) for d in range(DIMENSIONS)], 1)
            chance = np.exp((z := mean @ layer + bias) - z.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True) - truth) / len(bags)
            back = error @ layer.T
            for d in range(DIMENSIONS):
                slope[:, d] += np.bincount(buckets, shares * back[doc, d], BUCKETS)
            layer_slope += mean.T @ error
            bias_slope += error.sum(0)
        vectors -= move_vectors(slope).astype(np.float32)
        layer -= move_layer(layer_slope)
        bias -= 2 * bias_slope
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            found, n = np.unique(np.concatenate([*grams(text), np.empty(0, np.uint32)]), return_counts=True)
            rows.append((found.astype("<u4").tobytes(), (n / max(n.sum(), 1)).astype("<f4").tobytes()))
        buckets, shares = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(buckets, pa.binary()), pa.array(shares, pa.binary()), batch.column(1)],
            ["buckets", "shares", "toxic"])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the rows of ``labels`` (``doc_id``, ``toxic``) that aren't held out.

    At most ``SAMPLE`` labelled documents are used, the first in order of a hash of
    their ``doc_id``, and of these only the first with ``SAMPLE_BYTES`` of text together,
    so the driver needs the same memory however long texts are. Texts longer than
    ``LONGEST_SAMPLE`` bytes aren't trained on. Null labels are skipped; without any label
    the model gives every text the same score.
    """
    known = (labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
    sizes = docs.select("doc_id", size).join(F.broadcast(known), "doc_id").filter(F.col("size") <= LONGEST_SAMPLE)
    # One row for each chosen document and its copies of the same number.
    by_id = sizes.groupBy("doc_id", "toxic").agg(F.sum("size").alias("size"))
    in_order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
    chosen = (by_id.withColumn("upto", F.sum("size").over(in_order)).filter(F.col("upto") <= SAMPLE_BYTES)
              .select("doc_id", "toxic"))
    rows = (docs.select("doc_id", "text").filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST_SAMPLE)
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic")
            .mapInArrow(_bags, "buckets binary, shares binary, toxic int").collect())
    rows.sort(key=lambda r: (bytes(r.buckets), bytes(r.shares), r.toxic))  # tasks may end in any order
    bags = [(np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.shares, "<f4")) for r in rows]
    return fit(bags, np.array([r.toxic for r in rows], int))


def _scorer(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            scores = pa.array([model.value.score(x) for x in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], batch.schema.names)
    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; one of that name is replaced.

    Only ``text`` counts. Null and empty texts get the score of a text without any
    evidence, which is near the share of toxic documents in training.
    """
    docs = docs.drop("toxicity").withColumn("toxicity", F.lit(None).cast("double"))
    return docs.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(model)), docs.schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, by a model trained on ``labels``."""
    own = docs.withColumnRenamed("toxicity", "_own_toxicity")
    judged = score(own, train(docs, labels)).filter(F.col("toxicity") < threshold)
    return judged.select(*own.columns).toDF(*docs.columns)
