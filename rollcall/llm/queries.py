"""The operators of this package applied to the tables of a folder.

Each function takes ``(spark, source_dir)``, reads the whole table it is meant
for and returns one row per document, conversation or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rollcall.llm import (content_sort, decontamination, licenses, minhash, mixing, periodic_runs, phrases, simhash,
                          token_records, toxicity, url_rules)
from rollcall.session import scratch_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def record_digests(docs: DataFrame) -> DataFrame:
    """Writes ``docs`` as token records in a new folder and sums up what is read back from them.

    ``start`` counts the ids of all documents before, ``n_tokens`` includes the end
    id and ``ids_crc32`` is over the ids as 4 little-endian bytes each.
    """
    folder = scratch_dir(docs.sparkSession, "token-records")
    token_records.write_token_records(docs, folder, word_tokenizer(), end_id=1)
    return (token_records.read_token_records(docs.sparkSession, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def token_record_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token records, summed up."""
    return record_digests(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document, over shingles of three words."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words of a benchmark item, and of which."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("leak_words").alias("n_words"), decontamination.hit_words().alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"),
        (F.size("leak_spans") > 0).alias("contaminated"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the equal one that stays and the number of equal ones."""
    return content_sort.exact_duplicates(table(spark, source_dir, "documents"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """All license notices in each document, and the best one."""
    return licenses.find_licenses(table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = [url_rules.prefix_rule("com/", "allow"), url_rules.prefix_rule("example.com/en/", "block"),
             url_rules.prefix_rule("www.example.com/en/", "allow"), url_rules.prefix_rule("net/es/", "block"),
             url_rules.prefix_rule("net/fr/", "block"),
             *(url_rules.name_rule(name, "block") for name in url_rules.BLOCKED_NAMES)]
    return url_rules.judge(table(spark, source_dir, "pages"), url_rules.rule_table(spark, rules))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels that aren't held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, source_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number, strongest and checksums of the periodic runs in each text, and of the text without repeats.

    The strongest run has most periods; of equal ones the first, then the shortest period.
    """
    fields = "struct<start: bigint, length: bigint, period: bigint>"
    strongest = F.aggregate("runs", F.lit(None).cast(fields), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))))
    best = F.col("best")
    return (periodic_runs.find_runs(docs.select("doc_id", "text")).withColumn("best", strongest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
                    best["length"].alias("length"), best["period"].alias("period"),
                    F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def shingle_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document over links of 85% common shingles of five words, and whether it stays."""
    return (minhash.near_duplicates(table(spark, source_dir, "documents"), words_per_shingle=5, percent=85)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.collocations(table(spark, source_dir, "documents"))
