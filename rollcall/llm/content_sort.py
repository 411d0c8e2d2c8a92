"""Exact duplicates by sorting documents by their content.

Sampled splitters deal the normalised texts out in ranges, each range is sorted,
spilling to disk where needed, and equal texts end up side by side, where
comparing neighbours in full groups them. Texts are ranged by their first bytes and then a hash, which
keeps splitters short and ranges even where many texts begin alike.

A text with very many copies would fill one range. Such texts are known from a
count of hashes; their copies are dealt out in portions that are grouped like
texts of their own, and the few portions of a text are put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rollcall.sources.staging import stored

#: A text with more than this share of all rows is dealt out in portions of about that share.
PORTION = 1 / 1000

#: Characters of a text that splitters hold.
PREFIX = 24


def normalized(text: Column) -> Column:
    """``text`` with each run of white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: which equal document stays, and how many are equal.

    Columns: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with an equal text),
    ``group_size`` (rows with an equal text), ``kept`` and ``text_sha256`` (of the
    normalised text). Texts are equal if they are after ``normalized``. Repeated rows
    of the ``doc_id`` that stays are all marked as kept. Rows without ``doc_id`` count
    in ``group_size`` but aren't kept, unless no row of the group has one. Only
    ``doc_id`` and ``text`` are read.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("content"))
    texts = texts.withColumn("hash", F.xxhash64("content"))
    total = docs.count()
    # At most 1 / PORTION rows, which makes the broadcast safe at any size.
    many = (texts.groupBy("hash").agg(F.count("*").alias("n")).filter(F.col("n") > max(1, total * PORTION))
            .select(F.col("hash").alias("hot"), F.ceil(F.col("n") / max(1, total * PORTION)).alias("portions")))
    dealt = (texts.join(F.broadcast(many), F.col("hash") == F.col("hot"), "left")
             .withColumn("portion", F.pmod(F.xxhash64("doc_id"), F.col("portions"))))

    ranged = (dealt.select("doc_id", "content", "hash", "portion", F.left("content", F.lit(PREFIX)).alias("prefix"))
              .repartitionByRange("prefix", "hash", "portion"))
    equal = Window.partitionBy("prefix", "hash", "portion", "content")
    grouped = stored(ranged.select(
        "doc_id", F.min("doc_id").over(equal).alias("keep_id"), F.count("*").over(equal).alias("group_size"),
        F.sha2("content", 256).alias("text_sha256"), "portion"), "content-groups")

    whole = (grouped.filter("portion is not null").groupBy(F.col("text_sha256").alias("of"))
             .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")))
    put_together = grouped.join(F.broadcast(whole), F.col("text_sha256") == F.col("of"), "left")
    keep = F.when(F.col("of").isNull(), F.col("keep_id")).otherwise(F.col("first_id"))
    return (put_together.select("doc_id", keep.alias("keep_id"),
                                F.coalesce("rows", "group_size").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
