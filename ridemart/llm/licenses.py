"""Licence notices in texts, by minimum hashing of overlapping windows, in Spark expressions alone.

Notices are cut into passages of at most PASSAGE_WORDS words.  Texts are read in windows twice as
long that overlap by half, so that every passage lies whole in some window.  Windows and passages
are sets of word triples.  Each band holds the least of the triples' hashes under one hash
function; a window is compared with the passages it shares a band with.  A passage of k triples
in a window of n shares no band in (1 - k / n) ** BANDS of all cases: for the shortest notices,
with 1 of 22 triples, 1 in 450,000.  What is retrieved is then verified exactly.

Notices of related licences have most triples in common.  A passage therefore counts only if the
window holds a triple of it that tells it from each such passage of another licence.

Windows without a single triple of any notice cannot match and are left out before hashing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.license_texts import LICENSE_TEXTS
from ridemart.sources.tables import read_table

TRIPLE = 3
PASSAGE_WORDS = 12
BANDS = 280
# Share of a passage's triples that a window must hold.
CONTAINMENT = 0.6


def triples(text: Column | str) -> Column:
    """Hashes of all runs of three words, in order; empty for null texts and for fewer words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), lambda w: w != "")
    joined = F.zip_with(words, F.slice(words, 2, 2**30), lambda a, b: F.xxhash64(a, b))
    joined = F.zip_with(joined, F.slice(words, 3, 2**30), lambda a, b: F.xxhash64(a, b))
    return F.slice(joined, F.lit(1), F.greatest(F.size(words) - TRIPLE + 1, F.lit(0)))


def bands(items: Column | str) -> Column:
    """The least hash of a set under each of BANDS functions, with the function's number."""

    def least(band: Column) -> Column:
        return F.xxhash64(band, F.array_min(F.transform(items, lambda h: F.xxhash64(h, band))))

    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), least)


def notice_passages(spark: SparkSession, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """license, notice, passage and triples of every passage of the notices."""
    rows = []
    for name, texts in (notices or LICENSE_TEXTS).items():
        for notice, text in enumerate(texts):
            words = re.findall("[a-z0-9]+", text.lower())
            count = -(-len(words) // PASSAGE_WORDS)
            size = -(-len(words) // count)
            rows += [(name, notice, k, " ".join(words[k * size : (k + 1) * size])) for k in range(count)]
    passages = spark.createDataFrame(rows, "license string, notice int, passage int, text string")
    return passages.select("license", "notice", "passage", F.array_distinct(triples("text")).alias("passage_triples"))


def related_passages(passages: DataFrame) -> DataFrame:
    """license, notice, passage and related: triples of each passage of another licence that shares some but not all of its."""
    others = passages.select(F.col("license").alias("other"), F.col("passage_triples").alias("other_triples"))
    shared = F.arrays_overlap("passage_triples", "other_triples")
    differs = F.size(F.array_except("passage_triples", "other_triples")) > 0
    pairs = passages.join(F.broadcast(others), (F.col("license") != F.col("other")) & shared & differs, "left")
    return pairs.groupBy("license", "notice", "passage").agg(F.collect_set("other_triples").alias("related"))


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Licences whose notices stand in documents (doc_id, text).

    Returns doc_id, license, first_word (about where the notice begins, in words) and containment (the
    greatest share of a notice's passages that was found, at least a half); no row for a document without one.
    """
    passages = notice_passages(documents.sparkSession, notices)
    known = F.array(*[F.lit(r[0]) for r in passages.select(F.explode("passage_triples")).distinct().collect()])
    texts = documents.select("doc_id", triples("text").alias("all")).where(F.arrays_overlap("all", known))
    size, step = 2 * PASSAGE_WORDS - TRIPLE + 1, PASSAGE_WORDS
    starts = F.sequence(F.lit(0), F.size("all") - 1, F.lit(step))
    window = lambda s: F.struct(s.alias("first_word"), F.slice("all", s + 1, F.lit(size)).alias("window"))
    windows = texts.select("doc_id", F.explode(F.transform(starts, window)).alias("w")).select("doc_id", "w.*")
    windows = windows.where(F.arrays_overlap("window", known))
    hashed = windows.select("*", F.explode(bands("window")).alias("band"))
    templates = passages.select("*", F.explode(bands("passage_triples")).alias("band"))
    held = F.array_intersect("passage_triples", "window")
    met = hashed.join(F.broadcast(templates), "band").where(F.size(held) >= CONTAINMENT * F.size("passage_triples"))
    met = met.join(F.broadcast(related_passages(passages)), ["license", "notice", "passage"])
    met = met.where(F.forall("related", lambda other: F.size(F.array_except(held, other)) > 0))
    found = met.groupBy("doc_id", "license", "notice", "passage").agg(F.min("first_word").alias("first_word"))
    found = found.groupBy("doc_id", "license", "notice").agg(F.count("*").alias("n"), F.min("first_word").alias("first_word"))
    whole = passages.groupBy("license", "notice").agg(F.count("*").alias("passages"))
    share = found.join(F.broadcast(whole), ["license", "notice"]).withColumn("part", F.col("n") / F.col("passages"))
    best = share.where("part >= 0.5").groupBy("doc_id", "license")
    return best.agg(F.min("first_word").cast("long").alias("first_word"), F.max("part").alias("containment"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document of ``documents``."""
    return find_licenses(read_table(spark, data_dir, "documents"))
