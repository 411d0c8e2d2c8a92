"""Secrets in text: candidates by pattern, false positives removed by a random forest.

Any long run of key-like characters with a digit in it is a candidate: keys and
passwords, but also card numbers, file names and identifiers. So is whatever is
assigned to, or stands in quotes after, a word that announces a secret, however short
or plain it is. A random forest,
trained on findings that were labelled before, tells them apart by the candidate's
length, how often its characters change kind, how much of it is made of the corpus's
usual letter sequences, whether it has a tag in front or is part of a path, and the
words before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from rollcall.sources.staging import stored

#: Characters before a candidate that are looked at.
CONTEXT = 24

#: Words that announce a secret.
TELLING = ("api", "auth", "credential", "key", "passwd", "password", "pwd", "secret", "token")

KEY_LIKE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}={0,2}"

#: A telling word, the rest of its name and a closing quote or bracket: api_key, "password", env['TOKEN'].
TOLD = rf"(?i:{'|'.join(TELLING)})[\w.-]{{0,16}}[\"'\]]{{0,2}}"
ASSIGNED = r"\s{0,3}(?:[=:]{1,2}|[=:]>)\s{0,3}"
SCHEME = r"(?i:bearer|basic)\s"  # stands before the value in an Authorization header

#: Values after a telling word: in quotes, up to the closing one in the same line, or assigned without
#: quotes, up to the next space without closing punctuation. The first check is a quick one for most places.
VALUE = (r"(?<=[\s=:>\"'])(?:"
         + "".join(rf"(?<={quote})(?<={TOLD}(?:{ASSIGNED}|\s{{1,3}}){quote})(?!{quote})[^\n]+?(?=(?<!\\){quote})|" for quote in "\"'")
         + rf"(?![\s\"']|(?<=[=:])[=:>]|{SCHEME})(?<=[=:>]\s{{0,3}}[\"']?(?:{SCHEME})?)"
         + rf"(?<={TOLD}{ASSIGNED}[\"']?(?:{SCHEME})?)\S*[^\s\"'.,;)\]}}>])")

CANDIDATE = f"{VALUE}|{KEY_LIKE}"

#: Letter sequences in the dictionary, and the characters in each.
SEQUENCES, SEQUENCE = 3000, 3

#: Different findings of each label to train on, about, if there are more; and the size of the forest.
SAMPLE = 20_000
TREES, DEPTH, SEED = 20, 6, 5
HASHES = 1 << 32

FEATURES = ("length", "changes", "digits", "upper", "usual", "tagged", "path_like", "told", "assigned", "quoted")

#: A short tag in front of a key, as most providers put there to tell their keys' kinds.
TAGGED = r"^[A-Za-z]{2,8}[_-][A-Za-z0-9_-]+$"


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``place`` (from 1), ``before`` and ``found``.

    A null text has none, repeated rows have theirs each. Only ``doc_id`` and ``text`` are read.
    """
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found")
    between = F.split("text", CANDIDATE, -1).alias("between")  # one piece before each candidate, one at the end
    return (docs.select("doc_id", found, between).filter(F.size("found") > 0)
            .select("doc_id", "between", F.posexplode("found").alias("place", "found"))
            .select("doc_id", (F.col("place") + 1).alias("place"),
                    F.right(F.element_at("between", F.col("place") + 1), F.lit(CONTEXT)).alias("before"), "found"))


def usual_sequences(docs: DataFrame) -> list[str]:
    """The letter sequences that most words of the corpus contain, ``SEQUENCES`` at most.

    Words are counted first, so a repeated word costs one row however often it occurs.
    """
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,}\b"), F.lit(0)))
    words = docs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    places = F.sequence(F.lit(1), F.length("word") - SEQUENCE + 1)
    parts = words.select("n", F.explode(F.transform(places, lambda k: F.substring("word", k, SEQUENCE))).alias("part"))
    most = parts.groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(SEQUENCES)
    return [r.part for r in most.collect()]


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def features(found: DataFrame, usual: list[str]) -> DataFrame:
    """``found`` (``before``, ``found``) with one column for each of ``FEATURES``."""
    known = F.split(F.lit(" ".join(usual)), " ")  # one constant array
    text, before = F.col("found"), F.lower("before")
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - SEQUENCE + 1, F.lit(1)))
    parts = F.transform(places, lambda k: F.lower(F.substring(text, k, SEQUENCE)))
    hits = F.size(F.filter(parts, lambda p: F.array_contains(known, p)))
    change = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
    return found.select(
        *found.columns, F.length(text).cast("double").alias("length"), _share(text, change).alias("changes"),
        _share(text, "[0-9]").alias("digits"), _share(text, "[A-Z]").alias("upper"),
        (hits / F.size(parts)).alias("usual"), text.rlike(TAGGED).cast("double").alias("tagged"),
        (text.contains("/") | before.rlike(r"[/.@]$")).cast("double").alias("path_like"),
        before.rlike("|".join(TELLING)).cast("double").alias("told"),
        before.rlike("[=:][ \"']*$").cast("double").alias("assigned"),
        before.rlike("[\"']$").cast("double").alias("quoted"))


@dataclass
class Forest:
    """A trained forest, or without one the same probability for every candidate."""
    trees: PipelineModel | None
    usual: list[str]
    otherwise: float = 0.0


def train(labelled: DataFrame, usual: list[str]) -> Forest:
    """A forest from findings with ``before``, ``found`` and ``secret`` (0 or 1; null rows are skipped).

    Equal findings count once. Of a label with more than ``SAMPLE`` different ones, a
    share of about that many is used, chosen by a hash of their content; of any other
    label all are used, so rare secrets are never left out. Both labels weigh the same in
    training. If all findings have one label, that label is the answer for every candidate.
    """
    known = stored(labelled.select("before", "found", F.col("secret").cast("double").alias("label")).dropna().distinct(),
                   "secret-labels")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Forest(None, usual, *counts)
    share, weight = F.lit(None), F.lit(None)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, min(1.0, SAMPLE / n)).otherwise(share)
        weight = F.when(F.col("label") == label, max(1.0, SAMPLE / n)).otherwise(weight)
    some = known.filter(F.pmod(F.xxhash64("found", "before"), F.lit(HASHES)) < share * HASHES).withColumn("weight", weight)
    rows = stored(features(some, usual), "secret-findings")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, weightCol="weight")
    return Forest(Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows), usual)


def judge(found: DataFrame, forest: Forest, threshold: float = 0.5) -> DataFrame:
    """Candidates with ``probability`` and ``secret``, whether it reaches ``threshold``."""
    if forest.trees is None:
        judged = found.withColumn("probability", F.lit(float(forest.otherwise)))
    else:
        judged = forest.trees.transform(features(found, forest.usual)).select(
            *found.columns, vector_to_array("probability")[1].alias("probability"))
    return judged.withColumn("secret", F.col("probability") >= threshold)


def scan(docs: DataFrame, forest: Forest, threshold: float = 0.5) -> DataFrame:
    """The judged candidates of ``docs``."""
    return judge(candidates(docs), forest, threshold)
